"""Overlap detection for groups of any size, using a blocked similarity join.

Three techniques avoid an all-pairs comparison within each group:

* Deduplication: spans with equal text and offsets form one *shape*, identified by its first member.
* Blocking: shapes are compared only if they share an offset bin and a blocking term (prefix
  filtering; Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).
* Salting: a block that is still large is spread across several tasks.

None of these drops a matching pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit, struct

from spanloom.columns import END, START
from spanloom.functions.cells import offset_to_bin, range_to_bins
from spanloom.functions.evaluation import evaluate_once
from spanloom.functions.similarity import are_features_similar, wording
from spanloom.operators.overlaps.rules import beats, profile, touch
from spanloom.runtime.scratch import stage
from spanloom.runtime.session import shuffle_partitions
from spanloom.runtime.sizing import repartition_for_compute

# Longer texts are not replicated per term. They use the empty blocking term instead, which matches
# every shape in their bins.
_MAX_KEYED_CHARS = 256
SHAPES_PER_SALT = 256
_REVERSED = "span.end < span.start"


def _blocking_terms_expr(cutoff_pct: int) -> str:
    """Return SQL that selects blocking terms so that any two similar spans share at least one.

    Terms are sorted in a global order, longest first as those tend to be rare. A suffix holding at
    most cutoff^2 of the squared norm cannot by itself push the cosine similarity above the cutoff.
    """
    terms = "span.wording.terms"
    sorted_terms = (
        f"sort_array(transform(array_distinct({terms}), t -> struct(-length(t), t))).t"
    )
    all_distinct = f"span.wording.squared_norm = size({terms})"
    suffix_len = (
        f"if({all_distinct}, int(size({terms}) * {cutoff_pct**2} div 10000), 0)"
    )
    prefix = f"slice({sorted_terms}, 1, size({terms}) - {suffix_len})"
    return f"if(span.length <= {_MAX_KEYED_CHARS}, {prefix}, array(''))"


def _salt_exprs(tasks: int) -> tuple[str, str]:
    """Return SQL for the winner and loser salts, so that each pair in a block shares exactly one.

    A loser hashes to one salt and winners are replicated to all. Reversed spans cannot overlap each
    other, so in blocks with many of them a reversed winner hashes to one negative salt, and only
    non-reversed losers are replicated to the negative salts.
    """
    num_salts = f"least(coalesce(salts, 1), {tasks})"
    salt = f"pmod(xxhash64(span.place), {num_salts})"
    winner_salts = f"if(many_reversed AND {_REVERSED}, array(~{salt}), sequence(0, {num_salts} - 1))"
    negative_salts = (
        f"if(many_reversed AND NOT {_REVERSED}, sequence(-{num_salts}, -1), array())"
    )
    return winner_salts, f"array_append({negative_salts}, {salt})"


def _find_skewed_blocks(entries: DataFrame) -> DataFrame:
    """Return the blocks that need multiple `salts`, flagging those with `many_reversed` spans."""
    block_sizes = entries.groupBy("block").agg(
        expr(f"ceil(count(*) / {SHAPES_PER_SALT}) AS salts"),
        expr(f"count_if({_REVERSED}) > {SHAPES_PER_SALT} AS many_reversed"),
    )
    return stage(block_sizes.filter("salts > 1"), "large-blocks")


def _salt_join_side(
    side: str, entries: DataFrame, skewed_blocks: DataFrame, salts: str
) -> DataFrame:
    """Replicate block entries per salt, and rename the columns for one side of the join."""
    renames = {name: f"{side}_{name}" for name in ("block", "earlier_terms", "reach")}
    # `evaluate_once` keeps the struct intact: Spark 4.1 loses fields it prunes below a semi join.
    return (
        entries.join(skewed_blocks, "block", "left")
        .withColumn(f"{side}_salt", explode(expr(salts)))
        .withColumn(side, evaluate_once(col("span")))
        .drop("span", "salts", "many_reversed")
        .withColumnsRenamed(renames)
    )


class Shapes:
    """The deduplicated spans of each group, excluding those that cannot overlap anything.

    Spans are duplicates if they match on `scope`, offsets, text and the `alike` columns. A shape's
    profile holds its text features (`wording`), its member count (`copies`), and the positions of
    its first and last members (`place`, `last_place`). Members always overlap each other: a span
    that ends before it starts does not even intersect itself, so each such span is its own shape.
    """

    def __init__(
        self,
        spans: DataFrame,
        scope: Sequence[str],
        cutoff_pct: int,
        alike: Sequence[str] = (),
    ):
        self._spans = spans.selectExpr(
            "*", f"struct(if({END} < {START}, place, null)) AS reversed"
        )
        self._scope = list(dict.fromkeys(scope))
        self._cutoff_pct = cutoff_pct
        self._identity = list(
            dict.fromkeys([*scope, *alike, START, END, "theme_text", "reversed"])
        )

        deduplicated = self._spans.groupBy(*self._identity).agg(
            F.min("place").alias("place"),
            F.max("place").alias("last_place"),
            count("*").alias("copies"),
        )
        if "theme" not in self._identity:
            deduplicated = deduplicated.withColumn("theme", lit(None).cast("string"))
        extra_cols = [name for name in alike if name != "theme"]
        span = profile(
            f"{wording('theme_text')} AS wording", "copies", "last_place", *extra_cols
        )
        self.table = stage(
            repartition_for_compute(deduplicated)
            .select(*self._identity, evaluate_once(expr(span)).alias("span"))
            .filter("span.wording.squared_norm > 0")
            .selectExpr("*", f"{_blocking_terms_expr(cutoff_pct)} AS key_terms"),
            "shapes",
        )

    def members(self) -> DataFrame:
        """Return the spans with their shape's `place` as `shape`, null if they cannot overlap."""
        shape_ids = self.table.selectExpr(*self._identity, "span.place AS shape")
        return self._spans.join(shape_ids, self._identity, "left")

    def links(self) -> DataFrame:
        """Return each overlapping shape pair once, as `winner` and `loser` by first member."""
        overlap_start = greatest("winner.start", "loser.start")
        is_first_block = (
            col("loser_block.cell") == offset_to_bin(overlap_start)
        ) & expr("NOT arrays_overlap(winner_earlier_terms, loser_earlier_terms)")
        return self._meet("inner", is_first_block).select(
            *self._scope, "winner", "loser"
        )

    def self_links(self) -> DataFrame:
        """Pair each shape that has duplicates with itself, using the same schema as `links`."""
        duplicated = self.table.filter("span.copies > 1")
        return duplicated.selectExpr(*self._scope, "span AS winner", "span AS loser")

    def unbeaten(self) -> DataFrame:
        """Return the `place` of each shape no other beats; the semi join stops at one match."""
        losers = self._meet("left_semi", lit(True)).select("loser.place")
        return self.table.select("span.place").join(losers, "place", "left_anti")

    def _entries(self, terms_expr: str) -> DataFrame:
        """Return one row per shape and block.

        `reach` is an upper bound on the fraction of the squared norm from the block's term onwards.
        """
        return (
            self.table.withColumn("cell", explode(range_to_bins(col(START), col(END))))
            .selectExpr("*", f"posexplode({terms_expr}) AS (term_no, term)")
            .select(
                *self._scope,
                "span",
                struct(*self._scope, "cell", "term").alias("block"),
                expr("slice(key_terms, 1, term_no) AS earlier_terms"),
                expr(
                    "if(term = '', 1, 1 - term_no / span.wording.squared_norm) AS reach"
                ),
            )
        )

    def _meet(self, how: str, precondition: Column) -> DataFrame:
        """Join each shape, as `loser`, to the shapes in its blocks that overlap and outrank it."""
        winners = self._entries("key_terms")
        losers = self._entries("array_union(key_terms, array(''))")
        skewed_blocks = _find_skewed_blocks(winners)
        winner_salts, loser_salts = _salt_exprs(
            shuffle_partitions(self.table.sparkSession)
        )
        winners = _salt_join_side(
            "winner", winners.drop(*self._scope), skewed_blocks, winner_salts
        )
        losers = _salt_join_side("loser", losers, skewed_blocks, loser_salts)

        # At the first term two shapes share, their squared cosine is bounded by the product of
        # their `reach` values. The epsilon keeps this cheap filter safe from rounding errors.
        bound_filter = (
            f"winner_reach * loser_reach > {(self._cutoff_pct / 100) ** 2 - 1e-9}D"
        )
        is_candidate = expr(
            f"winner_block = loser_block AND winner_salt = loser_salt AND {bound_filter} "
            f"AND {touch('winner', 'loser')} AND {beats('winner', 'loser')}"
        )
        is_similar = expr(
            are_features_similar("winner.wording", "loser.wording", self._cutoff_pct)
        )
        # Use a sort-merge join: a broadcast join would not shuffle the losers, negating the salt.
        return losers.join(
            winners.hint("merge"), is_candidate & precondition & is_similar, how
        )
