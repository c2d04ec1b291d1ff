"""Word vectors trained on the warehouse texts, and evaluation of how well they separate themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr, lit, min_by

from spanloom.functions.arrays import unit_vector
from spanloom.functions.text import lowered_tokens
from spanloom.models.search import search_exactly
from spanloom.operators.ranking import running_totals
from spanloom.plans.warehouse import Warehouse
from spanloom.runtime.scratch import scratch_path, stage, transient_scratch
from spanloom.sources.files import publish
from spanloom.sources.reports import write_report
from spanloom.training.cooccurrence import DIMENSIONS, MIN_COMMENTS, learn_embeddings

# Minimum number of labels containing a theme word, and minimum percentage of them with one theme.
_MIN_LABELS, _MIN_THEME_PCT = 5, 80


def theme_words(labels: DataFrame) -> DataFrame:
    """Return each `word` that is labelled predominantly with one `theme`."""
    words = explode(array_distinct(lowered_tokens("theme_text")))
    word_themes = labels.dropna(subset="theme").select(words.alias("word"), "theme")
    return (
        word_themes.groupBy("word", "theme")
        .count()
        .groupBy("word")
        .agg(expr("sum(count) AS labels"), expr("max(struct(count, theme)) AS main"))
        .filter(
            f"labels >= {_MIN_LABELS} AND 100 * main.count >= {_MIN_THEME_PCT} * labels"
        )
        .select("word", "main.theme")
    )


def nearest_theme_words(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each theme word with `nearest_theme`, the theme of the most similar other theme word.

    Cosine similarity is ranked by distance between unit vectors. A zero vector has similarity 0
    with every vector, so it gets a dedicated dimension: one as a query and another as a reference.
    A final dimension offsets each reference by slightly more than the rounding error per preceding
    word, so ties go to the word that sorts first.
    """
    words = vectors.join(theme_words(labels), "word").withColumn("words", lit(1))
    words = running_totals(words, [], ["word"], "words").selectExpr(
        *(
            "words_before AS number",
            "word",
            "theme",
            f"{unit_vector('embedding')} AS direction",
        ),
        "double(forall(embedding, x -> x = 0)) AS void",
    )
    words = stage(words, "theme-words")
    queries = words.selectExpr(
        "number AS query_id", "direction || array(void, 0, 0) AS embedding"
    )
    extra_dims = "array(0, void, 1e-7 * sqrt(number))"
    refs = words.selectExpr(
        "number AS ref_id", f"direction || {extra_dims} AS embedding"
    )
    neighbours = (
        search_exactly(queries, refs, 2)
        .filter("ref_id != query_id")
        .groupBy("query_id")
    )
    return (
        neighbours.agg(min_by("ref_id", "position").alias("ref_id"))
        .join(words.selectExpr("number AS ref_id", "theme AS nearest_theme"), "ref_id")
        .join(words, expr("query_id = number"))
        .select("word", "theme", "nearest_theme")
    )


def learn_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_comments: int = MIN_COMMENTS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Train unsupervised vectors on all texts for words in at least `min_comments` comments.

    The table is saved as `word_vectors`. Pass it to `WordEncoder.from_model_words` to build an
    encoder, or to `train_theme_neighbours` to build a k-NN model. Labels are used only for
    evaluation: `report.json` contains `agreeing_share`, the fraction of theme words whose nearest
    theme word has the same theme.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "word-vectors")
    with transient_scratch(spark):
        vectors = learn_embeddings(warehouse.texts(), min_comments, dimensions)
        vectors = publish(vectors, f"{output_dir}/word_vectors")
        metrics = nearest_theme_words(vectors, warehouse.labels).selectExpr(
            "count(*) AS theme_words",
            "avg(int(theme = nearest_theme)) AS agreeing_share",
        )
        write_report(spark, output_dir, **metrics.first().asDict())
    return vectors
