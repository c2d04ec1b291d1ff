"""Per-theme isotonic regression that maps a span's score to its probability of being confirmed.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Evenly sized
range partitions of the sorted scores are therefore pooled in parallel first, and only the few
remaining steps are pooled per theme. All comparisons use integer arithmetic.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SCORE_BUCKETS = 256


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted (theme, low, high, spans, confirmed) steps until confirmation rates increase."""
    steps, schema = [], None
    for batch in batches:
        schema = batch.schema
        for theme, low, high, spans, confirmed in zip(*batch.to_pydict().values()):
            while steps:
                prev_theme, prev_low, _, prev_spans, prev_confirmed = steps[-1]
                if (
                    prev_theme != theme
                    or prev_confirmed * spans < confirmed * prev_spans
                ):
                    break
                steps.pop()
                low = prev_low
                spans = spans + prev_spans
                confirmed = confirmed + prev_confirmed
            steps.append((theme, low, high, spans, confirmed))
    if steps:
        yield pa.record_batch([list(column) for column in zip(*steps)], schema=schema)


def fit_curves(outcomes: DataFrame) -> DataFrame:
    """Fit calibration curves from `spans` and `confirmed` counts per distinct (`theme`, `score`).

    Returns the steps of each theme's curve: the `probability` for scores from `low` to `high`.
    """
    steps = outcomes.selectExpr(
        "theme", "score AS low", "score AS high", "spans", "confirmed"
    )
    schema = "theme string, low double, high double, spans bigint, confirmed bigint"
    return (
        steps.repartitionByRange("theme", "low")
        .sortWithinPartitions("theme", "low")
        .mapInArrow(_pool_adjacent_violators, schema)
        .repartition("theme")
        .sortWithinPartitions("theme", "low")
        .mapInArrow(_pool_adjacent_violators, schema)
        .selectExpr("theme", "low", "high", "confirmed / spans AS probability")
    )


def apply_curves(spans: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the calibrated `probability` for each span's `score`, or null if its theme has no curve.

    Scores between two steps use the lower step, and scores below all steps use the first.
    """
    theme_window = "OVER (PARTITION BY theme ORDER BY low)"
    steps = curves.selectExpr(
        "theme AS curve",
        f"if(row_number() {theme_window} = 1, 0D, low) AS from_score",
        f"lead(low, 1, double('infinity')) {theme_window} AS until_score",
        "probability",
    )
    first_bucket = f"floor(from_score * {_SCORE_BUCKETS})"
    last_bucket = f"floor(least(until_score, 1) * {_SCORE_BUCKETS})"
    steps = steps.withColumn(
        "cell", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
    )
    join_condition = expr(
        f"theme = curve AND floor(double(score) * {_SCORE_BUCKETS}) = cell "
        "AND score >= from_score AND score < until_score"
    )
    return spans.join(steps, join_condition, "left").select(
        *spans.columns, "probability"
    )
