"""Binary search over a sorted list that is known at query planning time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when

from spanloom.functions.evaluation import nested_literal


def find_partition_point(
    values: Sequence, value_type: str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the `values` matching `predicate` in O(log n). Matches must precede all non-matches."""
    values_array = nested_literal(list(values), f"array<{value_type}>")
    steps = [1 << bit for bit in reversed(range(len(values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            predicate(get(values_array, count + step - 1)), count + step
        ).otherwise(count)

    return aggregate(nested_literal(steps, "array<int>"), lit(0), advance)
