"""The grid used to sweep and tune span score thresholds."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, rint, when

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def highest_threshold_passed(score: Column) -> Column:
    """Return the highest of `THRESHOLD_PERCENTS` that the score meets, or 0 if it meets none.

    The score is cast to double first, so a 32-bit 0.9 falls below the 90% threshold.
    """
    score_double = score.cast("double")
    nearest = rint(least(score_double, lit(0.95)) * 20).cast("int") * 5
    return greatest(
        when(score_double >= nearest / 100, nearest).otherwise(nearest - 5), lit(0)
    )
