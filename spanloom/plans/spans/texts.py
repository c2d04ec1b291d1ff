"""Text model inference on distinct span texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spanloom.models.interfaces import Classifier, Encoder
from spanloom.models.search import search_approximately
from spanloom.operators.recommend import classify_spans
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.sizing import repartition_for_compute


def _span_texts(warehouse: Warehouse) -> DataFrame:
    return repartition_for_compute(warehouse.candidates.select("theme_text").distinct())


def embed_span_texts(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed each span text. Only the built-in encoder populates `known_tokens`."""
    warehouse = Warehouse(spark, data_dir)
    texts = _span_texts(warehouse)
    text_col = col("theme_text")
    if encoder is None:
        return warehouse.encoder().embed_counted(texts, text_col)
    return encoder.embed(texts.selectExpr("*", "int(null) AS known_tokens"), text_col)


def vote_nearest_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each span text's theme by a vote of its five nearest labelled neighbours."""
    warehouse = Warehouse(spark, data_dir)
    predictions = warehouse.neighbour_model().vote(
        _span_texts(warehouse), col("theme_text")
    )
    return predictions.selectExpr(
        "theme_text",
        "label",
        "votes",
        "neighbours[0].ref_id AS nearest_ref_id",
        "neighbours[0].distance AS nearest_distance",
    )


def classify_span_texts(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Classify each span text as for or against recommending, with a confidence score."""
    warehouse = Warehouse(spark, data_dir)
    return classify_spans(_span_texts(warehouse), classifier or warehouse.classifier())


def approx_nearest_examples(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each span text's `k` approximate nearest neighbours among the hand-labelled texts."""
    warehouse = Warehouse(spark, data_dir)
    encoder = warehouse.encoder()

    def embed_texts(texts: DataFrame, id_expr: str) -> DataFrame:
        embeddings = encoder.embed_counted(texts, col("theme_text"))
        return embeddings.filter("known_tokens > 0").selectExpr(id_expr, "embedding")

    refs = warehouse.labels.groupBy("theme_text").agg(F.min("label_id").alias("ref_id"))
    matches = search_approximately(
        embed_texts(_span_texts(warehouse), "theme_text AS query_id"),
        embed_texts(refs, "ref_id"),
        k,
    )
    return matches.selectExpr(
        "query_id AS theme_text", "position", "ref_id AS label_id", "distance"
    )
