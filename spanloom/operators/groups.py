"""Group spans by comment and isolate skewed (`crowded`) groups.

Most comments have only a few spans, which are best co-located with a single shuffle. A very long
or repeatedly scored comment may account for a large share of the table. `SpanGroups.split` detects
these skewed groups with one aggregation over the offsets, so each step can process them with a
plan that never sends an entire group to one task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, grouping, when

from spanloom.columns import END, KEY, START
from spanloom.runtime.scratch import stage_and_count
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS

# A group is skewed if its length-weighted span count exceeds this limit.
MAX_COMPACT_SPANS = 5_000
# A group is also skewed if more spans than this start in one offset bucket. Together, the two
# limits bound the number of pairs whose ranges touch.
MAX_COMPACT_STARTS = 256
_STRETCH_CHARS = 32
_MAX_SPAN_WEIGHT = 20

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SpanGroups:
    """Span rows grouped by the non-null key columns in `scope`."""

    scope: tuple[str, ...]
    compact: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def split(
        cls,
        spans: DataFrame,
        scope: Sequence[str] = (KEY,),
        max_spans: int = MAX_COMPACT_SPANS,
    ) -> "SpanGroups":
        """Split spans into compact and skewed groups. Requires an extra scan of `spans`."""
        scope = tuple(scope)
        start, end = (f"try_cast({offset} AS bigint)" for offset in (START, END))
        length_in_buckets = f"greatest({end} - {start}, 0) div {_STRETCH_CHARS}"
        skewed_keys, row_count = stage_and_count(
            spans.selectExpr(
                *scope,
                f"{start} div {_STRETCH_CHARS} AS stretch",
                f"least(1 + {length_in_buckets}, {_MAX_SPAN_WEIGHT}) AS weight",
            )
            .groupingSets([scope, (*scope, "stretch")], *scope, "stretch")
            .agg(
                when(grouping("stretch") == 1, F.sum("weight") > max_spans)
                .otherwise(count("*") > MAX_COMPACT_STARTS)
                .alias("is_crowded")
            )
            .filter("is_crowded")
            .select(*scope),
            "crowded-groups",
        )
        if not row_count:
            return cls(scope, spans)
        if row_count <= MAX_BROADCAST_ROWS:
            skewed_keys = broadcast(skewed_keys)
        return cls(
            scope,
            compact=spans.join(skewed_keys, list(scope), "left_anti"),
            crowded=spans.join(skewed_keys, list(scope), "left_semi"),
        )

    def map(self, step: Step, crowded_step: Step | None = None) -> "SpanGroups":
        """Apply `step` to both DataFrames; `crowded_step`, if given, overrides it for `crowded`."""
        crowded = None if self.crowded is None else (crowded_step or step)(self.crowded)
        return replace(self, compact=step(self.compact), crowded=crowded)

    def rows(self) -> DataFrame:
        """Return the union of the compact and skewed groups."""
        return (
            self.compact
            if self.crowded is None
            else self.compact.unionByName(self.crowded)
        )
