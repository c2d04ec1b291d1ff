"""Hamming distance search over fingerprints using permuted block tables (Manku et al., 2007).

If the bits are split into more blocks than the radius, two fingerprints within that radius must
match on some blocks. Each table buckets the fingerprints by one combination of blocks. An oversized
bucket is split into its own tables, whose blocks use a different bit permutation to spread out the
bits that may still differ. Splitting repeats while it at least halves the bucket's comparisons; a
cluster of near-duplicates that no block can separate stays unsplit. Buckets are compared in tiles
of bounded size, and pairs are deduplicated by counting them only in the first matching table at
each level. When short keys cause many chance collisions, a semi join first drops entries that have
no neighbour in their bucket.

The search is exact and uses only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from spanloom.functions.evaluation import evaluate_once
from spanloom.llm.corpus import ID
from spanloom.llm.simhash import BITS, WORD_BITS, WORDS, words_to_hex, hex_to_words
from spanloom.runtime.bloom import BloomFilter
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.sizing import repartition_for_compute
from spanloom.runtime.skew import join_skewed

TILE_FINGERPRINTS = 256

# Coprime to the number of bits and near its golden section, so adjacent bits are spread evenly.
_STRIDE = 37
# With keys shorter than this, most entries in a bucket are chance collisions.
_SELECTIVE_KEY_BITS = 24
_XOR_TEMPLATE = "x.w{0} ^ y.w{0}"
_HAMMING_DISTANCE_EXPR = " + ".join(
    f"bit_count({_XOR_TEMPLATE.format(word)})" for word in WORDS
)

_Masks = list[list[int]]


@dataclass(frozen=True)
class _HammingIndex:
    radius: int
    key_blocks: int
    tile_size: int

    def __post_init__(self):
        if (
            self.radius < 0
            or self.tile_size < 1
            or not 1 <= self.key_blocks <= BITS - self.radius
        ):
            raise ValueError(
                f"Expected a radius from 0, a tile size, and at most {BITS} blocks"
            )

    def masks(self, level: int) -> _Masks:
        """Return each table's key bitmask. Fingerprints within the radius match on at least one."""
        key_blocks = 1 if level else self.key_blocks
        n_blocks = self.radius + key_blocks
        blocks = [bit * _STRIDE**level % BITS * n_blocks // BITS for bit in range(BITS)]
        masks = (
            sum(
                1 << bit for bit, block in enumerate(blocks) if block in selected_blocks
            )
            for selected_blocks in combinations(range(n_blocks), key_blocks)
        )
        return [
            [(mask >> WORD_BITS * word) % (1 << WORD_BITS) for word in WORDS]
            for mask in masks
        ]

    def deal(self, entries: DataFrame, level: int) -> DataFrame:
        """Assign each entry of a `parent` bucket to one child bucket per table at this level."""
        keys = (
            ", ".join(_masked_word_exprs("entry.w{0}", mask))
            for mask in self.masks(level)
        )
        bucket_exprs = ", ".join(
            f"xxhash64(bucket, {table_no}, {key})" for table_no, key in enumerate(keys)
        )
        exploded = entries.selectExpr(
            "*", f"posexplode(array({bucket_exprs})) AS (table_no, part)"
        )
        return exploded.selectExpr(
            "entry",
            "bucket AS parent",
            "part AS bucket",
            "path || array(table_no + 1L) AS path",
        )

    def buckets(self, entries: DataFrame) -> list[DataFrame]:
        """Return each level's candidates: `entry`, `bucket`, table `path` and bucket `count`."""
        is_oversized = f"count > {(self.radius + 1) * self.tile_size}"
        halves_comparisons = (
            f"2 * sum(pow(count, 2)) <= pow(sum(count) / {self.radius + 1}, 2)"
        )
        root_bucket = entries.selectExpr(
            "entry", "0L AS bucket", "cast(array() AS array<long>) path"
        )
        bucketed = self.deal(repartition_for_compute(root_bucket), 0)
        sizes = bucketed.groupBy("bucket").count()
        levels = []
        while True:
            sizes, n_oversized = stage_and_count(
                sizes.filter("count > 1"), "bucket-sizes", is_oversized
            )
            bloom_filter = BloomFilter.of(sizes.select("bucket"), sizes.count())
            bucketed = bloom_filter.passing(bucketed.drop("parent"), "bucket")
            if not n_oversized:
                return [*levels, join_skewed(bucketed, sizes, "bucket")]
            oversized = join_skewed(
                bucketed, sizes.filter(is_oversized), "bucket", "left_semi"
            )
            children = self.deal(stage(oversized, "crowded-buckets"), len(levels) + 1)
            child_sizes = stage(
                children.groupBy("parent", "bucket").count(), "part-sizes"
            )
            to_split = (
                child_sizes.groupBy("parent")
                .agg(expr(f"{halves_comparisons} AS pays"))
                .filter("pays")
            )
            unsplit_sizes = sizes.join(
                to_split.selectExpr("parent AS bucket"), "bucket", "left_anti"
            )
            levels.append(join_skewed(bucketed, unsplit_sizes, "bucket"))
            bucketed = children
            sizes = child_sizes.join(to_split, "parent", "left_semi").drop("parent")

    def with_partners(self, bucketed: DataFrame) -> DataFrame:
        """Keep entries with a neighbour in their bucket, and recompute each bucket's `count`.

        The semi join runs in generated code, materialises no pairs and stops at the first match.
        """
        others = bucketed.selectExpr(
            "bucket AS other_bucket", *(f"entry.w{word}" for word in WORDS)
        )
        distance = " + ".join(f"bit_count(entry.w{word} ^ w{word})" for word in WORDS)
        is_distinct = " OR ".join(f"entry.w{word} != w{word}" for word in WORDS)
        join_condition = expr(
            f"bucket = other_bucket AND {distance} <= {self.radius} AND ({is_distinct})"
        )
        matched = bucketed.select("bucket", "path", "entry").join(
            others.hint("merge"), join_condition, "semi"
        )
        matched = stage(matched, "partnered-entries")
        return join_skewed(matched, matched.groupBy("bucket").count(), "bucket")

    def matches(self, entries: DataFrame) -> DataFrame:
        """Return each entry `x` and its neighbours `near` per tile. Each pair counts in one tile."""
        levels = self.buckets(stage(entries, "fingerprints"))
        bucketed = reduce(DataFrame.unionByName, levels)
        if BITS * self.key_blocks < _SELECTIVE_KEY_BITS * (
            self.radius + self.key_blocks
        ):
            bucketed = self.with_partners(bucketed)
        salted = bucketed.selectExpr(
            *("bucket", "path", "entry"),
            f"pmod(xxhash64(entry), count div {self.tile_size} + 1) AS own",
            f"explode(sequence(0L, count div {self.tile_size})) AS other",
        )
        tile_keys = ("bucket", "path", least("own", "other"), greatest("own", "other"))
        tiles = salted.groupBy(*tile_keys).agg(
            expr("collect_list(entry) FILTER (WHERE own <= other) AS firsts"),
            expr("collect_list(entry) FILTER (WHERE own > other) AS seconds"),
            expr("bool_and(own = other) AS diagonal"),
        )

        def build_first_table_expr(level: int) -> str:
            masked_xors = (
                " | ".join(_masked_word_exprs(_XOR_TEMPLATE, mask))
                for mask in self.masks(level)
            )
            cases = (
                f"WHEN ({bits}) = 0 THEN {table_no}L"
                for table_no, bits in enumerate(masked_xors, 1)
            )
            return f"CASE {' '.join(cases)} ELSE 0L END"

        first_tables = ", ".join(map(build_first_table_expr, range(len(levels))))
        is_first_table = f"path = slice(array({first_tables}), 1, size(path))"
        candidates_expr = "if(diagonal OR x_no >= size(firsts), firsts, seconds)"
        neighbours_expr = f"filter({candidates_expr}, y -> {_HAMMING_DISTANCE_EXPR} <= {self.radius} AND x != y AND {is_first_table})"
        members = tiles.selectExpr("*", "posexplode(firsts || seconds) AS (x_no, x)")
        return members.select(
            "x", evaluate_once(expr(neighbours_expr)).alias("near")
        ).filter("size(near) > 0")


def _masked_word_exprs(template: str, mask: list[int]) -> list[str]:
    return [f"({template.format(word)}) & {bits}L" for word, bits in enumerate(mask)]


def _entry_struct_expr(*fields: str) -> str:
    words = (
        f"{value} AS w{word}" for word, value in enumerate(hex_to_words("fingerprint"))
    )
    return f"struct({', '.join([*words, *fields])}) AS entry"


def _entry_to_hex(entry: str) -> str:
    return words_to_hex(f"{entry}.w{word}" for word in WORDS)


def find_fingerprint_pairs(
    df: DataFrame,
    radius: int = 4,
    key_blocks: int = 2,
    tile_size: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Return `a`, `b` and `distance` for all distinct fingerprints within Hamming `radius`, a < b.

    Fingerprints are deduplicated first, so exact duplicates are never paired. Nulls and other
    columns are ignored. For large clusters of near-duplicates prefer `with_neighbour_counts`, which
    does not materialise pairs.
    """
    entries = (
        df.select("fingerprint").dropna().distinct().selectExpr(_entry_struct_expr())
    )
    matches = _HammingIndex(radius, key_blocks, tile_size).matches(entries)
    pairs = matches.selectExpr("x", "explode(filter(near, y -> x < y)) AS y")
    return pairs.selectExpr(
        _entry_to_hex("x"), _entry_to_hex("y"), _HAMMING_DISTANCE_EXPR
    ).toDF("a", "b", "distance")


def with_neighbour_counts(
    df: DataFrame,
    radius: int = 4,
    key_blocks: int = 2,
    tile_size: int = TILE_FINGERPRINTS,
    id_col: str = ID,
) -> DataFrame:
    """Add `n_near` (the count of other rows with `fingerprint` within `radius`) and `first_near_id`.

    `first_near_id` is the smallest non-null id among those rows and the row itself. Matches are
    aggregated within each tile, so pairs are never materialised as rows. Duplicate rows count as
    neighbours of each other, and rows with a null fingerprint get nulls. The two columns overwrite
    existing columns of the same name, and all others pass through.
    """
    index = _HammingIndex(radius, key_blocks, tile_size)
    df = stage(df.drop("n_near", "first_near_id"), "fingerprinted-rows")
    fingerprint_groups = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    fingerprint_groups = fingerprint_groups.agg(
        count("*").alias("n"), F.min(id_col).alias("first")
    )
    entries = fingerprint_groups.selectExpr(_entry_struct_expr("n", "first"))
    partial_counts = index.matches(entries).selectExpr(
        "x",
        "aggregate(near.n, 0L, (total, n) -> total + n) AS n",
        "array_min(near.first) AS first",
    )
    totals = (
        partial_counts.union(entries.select("entry", "entry.n", "entry.first"))
        .groupBy(*(f"x.w{word}" for word in WORDS))
        .agg(expr("sum(n) - 1 AS n_near"), expr("min(first) AS first_near_id"))
    )
    fingerprint = words_to_hex(f"w{word}" for word in WORDS)
    totals = totals.selectExpr(
        f"{fingerprint} AS fingerprint", "n_near", "first_near_id"
    )
    joined = join_skewed(df, totals, "fingerprint", "left")
    return joined.select(df["*"], "n_near", "first_near_id")
