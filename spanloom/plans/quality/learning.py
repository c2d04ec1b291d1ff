"""Model training on labelled data and evaluation on held-out data."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
    struct,
)

from spanloom.columns import KEY, TEXT
from spanloom.functions.text import normalise, terms
from spanloom.operators.labels import confirm_spans, in_labelled_comments
from spanloom.operators.recommend import classify_spans
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path, stage, transient_scratch
from spanloom.runtime.sizing import repartition_for_compute
from spanloom.sources.files import publish, write_file
from spanloom.sources.reports import write_report
from spanloom.training.calibration import apply_curves, fit_curves
from spanloom.training.classifier import load_classifier, train_classifier
from spanloom.training.clustering import cluster_embeddings
from spanloom.training.neighbours import (
    load_neighbour_model,
    project_words,
    train_neighbour_model,
)
from spanloom.training.span_tagger import evaluate_spans, tag_spans, train_tagger


def _publish_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Publish `predictions` and write accuracy on rows with non-null `actual` to `report.json`."""
    metrics = Observation()
    observed = predictions.observe(
        metrics,
        expr("count(actual) AS examples"),
        expr("avg(int(predicted = actual)) AS accuracy"),
    )
    published = publish(observed, f"{output_dir}/predictions")
    write_report(predictions.sparkSession, output_dir, **metrics.get)
    return published


def train_recommend_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the recommend classifier, save it as `model` and predict on the test fold."""
    output_dir = output_dir or scratch_path(spark, "classifier")
    labels = Warehouse(spark, data_dir).labels.filter("theme_text != ''")
    train_set = labels.filter("fold = 'train'").selectExpr(
        "theme_text text", "recommend category"
    )
    train_classifier(train_set.dropna(), f"{output_dir}/model")

    test_set = labels.filter("fold = 'test'").withColumnRenamed("recommend", "actual")
    predicted = classify_spans(test_set, load_classifier(spark, f"{output_dir}/model"))
    predicted = predicted.selectExpr(
        "label_id", "actual", "recommend AS predicted", "confidence"
    )
    return _publish_predictions(predicted, output_dir)


def train_span_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train span models for all themes, save them as `model` and annotate the test comments.

    Per-theme precision and recall are written to `accuracy`.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "span-models")
    train_set = warehouse.labels.filter("fold = 'train'")
    test_set = warehouse.labels.filter("fold = 'test'")

    model = train_tagger(in_labelled_comments(warehouse.texts(), train_set), train_set)
    model = publish(model, f"{output_dir}/model")
    with transient_scratch(spark):
        spans = tag_spans(in_labelled_comments(warehouse.texts(), test_set), model)
        spans = publish(spans, f"{output_dir}/spans")
        write_file(evaluate_spans(spans, test_set), f"{output_dir}/accuracy")
    return spans


def train_theme_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embeddings: DataFrame | None = None,
) -> DataFrame:
    """Train text vectors and a k-NN model, save them as `model` and predict on the test fold.

    If given, `embeddings` (as saved by `learn_word_vectors`) replace the random projection.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "neighbour-model")
    labels = warehouse.labels.dropna(subset=["theme", "theme_text"])
    if embeddings is None:
        vectors = project_words(warehouse.texts())
    else:
        vectors = embeddings.selectExpr("word", "embedding AS vector")
    train_neighbour_model(
        vectors, labels.filter("fold = 'train'"), f"{output_dir}/model"
    )

    test_set = repartition_for_compute(
        labels.filter("fold = 'test'").select("label_id", "theme", "theme_text")
    )
    model = load_neighbour_model(spark, f"{output_dir}/model")
    with transient_scratch(spark):
        votes = model.vote(test_set, col("theme_text"))
        predicted = votes.selectExpr(
            "label_id", "theme AS actual", "label AS predicted", "votes"
        )
        return _publish_predictions(predicted, output_dir)


def _calibrate(
    warehouse: Warehouse, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Fit and save calibration curves; return training outcomes by theme and score, and curves."""
    labels = warehouse.labels.filter("fold = 'train'")
    outcomes = stage(
        confirm_spans(
            in_labelled_comments(warehouse.candidates, labels), labels, [KEY, "theme"]
        )
        .groupBy("theme", expr("double(score) AS score"))
        .agg(expr("count(*) AS spans"), expr("count_if(confirmed) AS confirmed")),
        "outcomes",
    )
    output_dir = output_dir or scratch_path(warehouse.spark, "calibration")
    return outcomes, publish(fit_curves(outcomes), f"{output_dir}/curves")


def calibrate_span_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each theme's scores to the probability of a label match and save the `curves`."""
    return apply_curves(*_calibrate(Warehouse(spark, data_dir), output_dir))


def expected_true_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of true positives per organisation and theme from calibrated scores.

    Raw hit counts overstate themes with low thresholds; the estimates are comparable across themes.
    """
    warehouse = Warehouse(spark, data_dir)
    _, curves = _calibrate(warehouse, output_dir)
    return (
        apply_curves(warehouse.hits().dropna(subset="up_id"), curves)
        .groupBy("up_id", "theme")
        .agg(count("*").alias("hits"), F.sum("probability").alias("expected_true_hits"))
    )


def cluster_unthemed_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 8,
    top_words: int = 20,
) -> DataFrame:
    """Cluster the comments that have no hits, to suggest new themes.

    Each cluster's size, centroid and most frequent words are written to `clusters`.
    """
    warehouse = Warehouse(spark, data_dir)
    unthemed = warehouse.texts().join(
        warehouse.hits().select(KEY).distinct(), KEY, "left_anti"
    )
    embedded = stage(
        warehouse.encoder().embed_counted(repartition_for_compute(unthemed), col(TEXT)),
        "unthemed",
    )
    assignments, clusters = cluster_embeddings(embedded.filter("known_tokens > 0"), k)

    frequency_window = Window.partitionBy("cluster").orderBy(desc("count"), "word")
    cluster_words = (
        assignments.select("cluster", explode(terms(normalise(TEXT))).alias("word"))
        .groupBy("cluster", "word")
        .count()
        .withColumn("position", row_number().over(frequency_window))
        .filter(col("position") <= top_words)
        .groupBy("cluster")
        .agg(
            sort_array(collect_list(struct("position", "word")))["word"].alias(
                "top_words"
            )
        )
    )
    output_dir = output_dir or scratch_path(spark, "clustering")
    write_file(
        clusters.join(cluster_words, "cluster", "left"), f"{output_dir}/clusters"
    )
    return assignments.select(KEY, "cluster", "distance")
