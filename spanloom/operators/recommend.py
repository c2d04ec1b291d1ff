"""Classify spans as for or against recommending the organisation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spanloom.functions.arrays import max_map_entry
from spanloom.models.interfaces import Classifier


def classify_spans(spans: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Add `recommend`, the top-scoring category for `theme_text`, and its `confidence`.

    Both are null for irrelevant spans, for empty texts, when the classifier returns no
    categories, and for all rows if `classifier` is None.
    """
    if classifier is None:
        return spans.selectExpr(
            "*", "string(null) AS recommend", "double(null) AS confidence"
        )
    is_eligible = "theme_text != ''" + (
        " AND relevant = 1" if "relevant" in spans.columns else ""
    )
    return (
        classifier.categorise(spans, expr(f"if({is_eligible}, theme_text, null)"))
        .selectExpr("*", f"{max_map_entry('categories')} AS best")
        .selectExpr("*", "best.key AS recommend", "best.value AS confidence")
        .drop("categories", "best")
    )
