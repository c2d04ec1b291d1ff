"""Convert comments and raw model outputs into span rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanloom.columns import KEY, SPAN_COLUMNS, TEXT
from spanloom.models.interfaces import Annotator
from spanloom.operators.hits import with_theme_settings
from spanloom.operators.retrained import flatten_outputs
from spanloom.operators.tokens import tokenize
from spanloom.plans.warehouse import Warehouse


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every comment, including the offsets used to build spans."""
    return tokenize(Warehouse(spark, data_dir).texts()).drop("piece")


def annotate_comments(
    spark: SparkSession, data_dir: str, annotator: Annotator | None = None
) -> DataFrame:
    """Run each theme's span model on every comment and keep spans that meet their threshold."""
    warehouse = Warehouse(spark, data_dir)
    annotator = annotator or warehouse.annotator()
    spans = annotator.annotate(warehouse.comments.distinct(), col(TEXT), [KEY])
    return spans.select(KEY, *SPAN_COLUMNS)


def flatten_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode retrained model outputs into span rows, flagging those that meet their threshold."""
    warehouse = Warehouse(spark, data_dir)
    spans = with_theme_settings(flatten_outputs(warehouse.retrained), warehouse.themes)
    return spans.select("output_id", "position", KEY, *SPAN_COLUMNS, "passes")
