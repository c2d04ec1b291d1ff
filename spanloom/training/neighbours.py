"""Nearest-neighbour model training: text vectors from all comments, reference points from labels.

A text's vector is a random projection of its TF-IDF vector, normalised to unit length. Each word's
direction comes from the bits of its hash and its magnitude from its inverse document frequency.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    explode,
    get,
    lit,
    log1p,
    xxhash64,
)

from spanloom.columns import TEXT
from spanloom.functions.text import lowered_tokens
from spanloom.models.neighbours import NeighbourModel
from spanloom.models.search import search_approximately
from spanloom.models.word_vectors import WordEncoder, WordVectors
from spanloom.runtime import filesystem
from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import collect_bounded, repartition_for_compute
from spanloom.sources.files import write_file
from spanloom.sources.settings import MAX_THEMES

DIMENSIONS = 64

# IDF smoothing: words in less than this fraction of comments weigh alike, so typos do not dominate.
RARE_SHARE = 0.001


def project_words(comments: DataFrame) -> DataFrame:
    """Return `word` and its IDF-weighted random `vector` for every word in the comments."""
    # Tokens are never empty, so an empty-string sentinel counts the comments in the same pass.
    words = array_union(lowered_tokens(TEXT), array(lit("")))
    counts = (
        repartition_for_compute(comments)
        .select(explode(words).alias("word"))
        .groupBy("word")
        .count()
    )
    counts = stage(counts, "word-counts")
    doc_freq = col("count") / counts.filter("word = ''").select(F.max("count")).scalar()
    vector_expr = f"transform(sequence(0, {DIMENSIONS - 1}), i -> (2 * getbit(bits, i) - 1) * rarity)"
    return (
        counts.filter("word != ''")
        .withColumns(
            {"rarity": log1p(1 / (doc_freq + RARE_SHARE)), "bits": xxhash64("word")}
        )
        .selectExpr("word", f"{vector_expr} AS vector")
    )


def _load_encoder(spark: SparkSession, model_dir: str) -> WordEncoder:
    return WordEncoder(
        WordVectors.read(spark, f"{model_dir}/word_vectors"), unit_length=True
    )


def train_neighbour_model(
    word_vectors: DataFrame, labels: DataFrame, model_dir: str
) -> None:
    """Save `word_vectors`, the labelled `points`, and the class-to-theme mapping `themes.json`."""
    spark = labels.sparkSession
    write_file(word_vectors, f"{model_dir}/word_vectors")

    valid_labels = labels.dropna(subset=["theme", "theme_text"])
    theme_rows = collect_bounded(
        valid_labels.select("theme").distinct(), MAX_THEMES, "themes"
    )
    themes = sorted(row.theme for row in theme_rows)
    filesystem.write_text(spark, f"{model_dir}/themes.json", json.dumps(themes))

    examples = valid_labels.groupBy("theme_text", "theme").agg(
        F.min("label_id").alias("ref_id")
    )
    class_no = array_position(lit(themes).cast("array<string>"), col("theme")) - 1
    points = _load_encoder(spark, model_dir).embed(examples, col("theme_text"))
    points = points.select(
        "ref_id", "embedding", class_no.cast("int").alias("class_no")
    )
    write_file(points, f"{model_dir}/points")


def load_neighbour_model(spark: SparkSession, model_dir: str) -> NeighbourModel:
    """Load a saved model. It always uses approximate search, as its points grow with the labels."""
    themes = json.loads(filesystem.read_text(spark, f"{model_dir}/themes.json"))
    points = spark.read.schema("ref_id bigint, embedding array<double>, class_no int")
    points = points.parquet(f"{model_dir}/points").withColumn(
        "label", get(lit(themes).cast("array<string>"), col("class_no"))
    )
    encoder = _load_encoder(spark, model_dir)
    return NeighbourModel(
        encoder, points, max_broadcast_points=0, search_many=search_approximately
    )
