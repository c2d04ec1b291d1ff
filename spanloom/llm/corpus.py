"""Read corpus tables and compare their texts by digest to avoid shuffling them."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    unhex,
)

from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS, repartition_for_compute
from spanloom.sources.tables import table_path

ID = "doc_id"
TEXT = "text"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Pass the tokenizer folder, or name it in TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def to_valid_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with '' and malformed UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a comparison or join key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def stage_lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Stage a narrow table for a broadcast join if it is small enough, or else a shuffle join."""
    df, n_rows = stage_and_count(df, name)
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


@dataclass(frozen=True)
class DistinctTexts:
    """A corpus deduplicated by exact text match.

    `members` holds `id` and `digest` for each row, and `texts` holds `digest`, `text` and the
    number of `copies` for each distinct text. Duplicates are dropped within each task before the
    shuffle, so a heavily duplicated text does not cause skew.
    """

    members: DataFrame
    texts: DataFrame
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, text_col: str, id_expr: Column) -> "DistinctTexts":
        df = repartition_for_compute(
            docs.select(id_expr.alias("id"), to_valid_text(text_col).alias("text"))
        )
        df = df.withColumn("digest", text_digest(col("text")))
        observation = Observation()
        observed = df.observe(observation, F.sum(octet_length("text")).alias("bytes"))
        members = stage(observed.select("id", "digest"), "text-members")
        counts = members.groupBy("digest").agg(count("*").alias("copies"))
        duplicates = stage_lookup_table(counts.filter("copies > 1"), "copied-texts")
        texts = df.select("digest", "text")
        singletons = texts.join(duplicates, "digest", "left_anti").withColumn(
            "copies", lit(1)
        )
        texts = texts.join(duplicates, "digest").distinct().unionByName(singletons)
        return cls(members, texts, observation.get["bytes"] or 0)
