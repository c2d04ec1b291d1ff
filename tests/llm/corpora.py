"""Small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\x0b\x0c"),
    (-4, "one"),
    (-5, "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 中文 😀 é a b \x00 \x1c it's 'S 12,5"),
    (-6, "said twice in just the same way"),
    (-6, "said twice in just the same way"),
    (-6, "the same id with another text"),
    (None, "a row without an id"),
    (None, None),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key node root digest size copies item fields found cut row score hits offset shard "
    "identity fingerprint notices token_ids kept_text"
).split()


def generate_text(n_words: int, seed: Hashable) -> str:
    """Generate a text of random words; different seeds share words only by chance."""
    rng = random.Random(str(seed))
    word_chars = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_chars))


def apply_random_edits(text: str, n_edits: int, seed: Hashable) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(1, (seed, index))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (`doc_id`, `text`) DataFrame with extra, conflicting column names."""
    docs = table(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))
