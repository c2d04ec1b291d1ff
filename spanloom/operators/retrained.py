"""Operators for model output stored as parallel arrays of spans and scores, one row per call."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from spanloom.columns import KEY
from spanloom.runtime.skew import join_skewed


def flatten_outputs(outputs: DataFrame) -> DataFrame:
    """Return one row per span-score pair, with its `position`; unpaired elements are dropped."""
    zipped = "slice(arrays_zip(spans, scores), 1, least(array_size(spans), array_size(scores)))"
    return outputs.selectExpr(
        "output_id", KEY, "theme", f"posexplode({zipped}) AS (position, pair)"
    ).selectExpr(
        "output_id", "position", KEY, "theme", "pair.spans.*", "pair.scores AS score"
    )


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """Return the latest output with non-null `spans` and `scores` for each comment and theme."""
    key_window = Window.partitionBy(KEY, "theme")
    latest_first = key_window.orderBy(desc("scored_at"), desc("output_id"))
    return (
        outputs.dropna(subset=["spans", "scores"])
        .withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )


def replace_spans(
    existing: DataFrame, rescored: DataFrame, new_spans: DataFrame
) -> DataFrame:
    """Drop the existing spans of each comment and theme in `rescored`, then append `new_spans`."""
    join_keys = [KEY, "theme"]
    return join_skewed(
        existing, rescored.select(*join_keys), join_keys, "left_anti"
    ).unionByName(new_spans)
