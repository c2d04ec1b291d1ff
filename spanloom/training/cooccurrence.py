"""Word embeddings trained on co-occurrence counts (Levy and Goldberg, 2014).

The positive pointwise mutual information (PPMI) matrix is factorised, so words with similar contexts
get vectors with similar directions. Each vector is scaled by its word's squared inverse document
frequency (IDF), so that informative words dominate when vectors are summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, log1p

from spanloom.columns import TEXT
from spanloom.functions.arrays import unit_vector
from spanloom.functions.text import lowered_tokens
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.sizing import broadcast_if_small, repartition_for_compute
from spanloom.training.factorisation import factorise
from spanloom.training.neighbours import RARE_SHARE

MIN_COMMENTS = 5
WINDOW_TOKENS = 8
DIMENSIONS = 88


def cooccurrences(texts: DataFrame, vocabulary: DataFrame, window: int) -> DataFrame:
    """Return symmetric co-occurrences (`row`, `column`, `nearness`) of in-vocabulary `words`.

    Adjacent words have weight `window`, which decreases by 1 for each token between them.
    """
    context_expr = f"posexplode(slice(words, place + 2, {window})) AS (gap, column)"
    tokens = texts.selectExpr("words", "posexplode(words) AS (place, row)")
    pairs = tokens.selectExpr("row", context_expr)
    pairs = pairs.groupBy(
        expr("least(row, column) AS a"), expr("greatest(row, column) AS b")
    )
    pairs = pairs.agg(F.sum(window - col("gap")).alias("nearness"))
    vocab_words = broadcast_if_small(vocabulary.select("word"))
    pairs = pairs.join(vocab_words.toDF("a"), "a", "left_semi").join(
        vocab_words.toDF("b"), "b", "left_semi"
    )
    symmetric_pairs = (
        "array_distinct(array(struct(a AS row, b AS column), (b AS row, a AS column)))"
    )
    return pairs.selectExpr(
        f"inline({symmetric_pairs})", "nearness * if(a = b, 2, 1) AS nearness"
    )


def associations(counts: DataFrame, prior: int) -> DataFrame:
    """Return the positive pointwise mutual information as `value`; `prior` smooths rare pairs."""
    totals = stage(
        counts.groupBy("row").agg(expr("double(sum(nearness)) AS total")), "totals"
    )
    grand_total = totals.select(F.sum("total")).scalar()
    totals = broadcast_if_small(totals)
    counts = counts.join(totals.toDF("row", "of_row"), "row")
    counts = counts.join(totals.toDF("column", "of_column"), "column")
    expected_count = col("of_row") * col("of_column") / grand_total
    pmi = log((col("nearness") + prior) / (expected_count + prior))
    return counts.select("row", "column", pmi.alias("value")).filter("value > 0")


def learn_embeddings(
    comments: DataFrame,
    min_comments: int = MIN_COMMENTS,
    dimensions: int = DIMENSIONS,
    window: int = WINDOW_TOKENS,
) -> DataFrame:
    """Return `word`, its number of `comments` and its `embedding`, given one row per comment.

    Includes every lower-cased token that appears in at least `min_comments` comments. Words with
    no PPMI entries get a zero vector.
    """
    texts = repartition_for_compute(comments.dropna(subset=TEXT)).select(
        lowered_tokens(TEXT).alias("words")
    )
    texts, n_texts = stage_and_count(texts, "comment-words")
    vocabulary = texts.selectExpr("explode(array_distinct(words)) AS word").groupBy(
        "word"
    )
    vocabulary = vocabulary.agg(count("*").alias("comments"))
    vocabulary = stage(vocabulary.filter(col("comments") >= min_comments), "vocabulary")

    counts = stage(cooccurrences(texts, vocabulary, window), "cooccurrences")
    factor = factorise(
        stage(associations(counts, prior=window), "associations"), dimensions
    )
    direction = unit_vector(f"nvl(vector, array_repeat(0D, {dimensions}))")
    idf = log1p(1 / (col("comments") / max(n_texts, 1) + RARE_SHARE))
    return (
        vocabulary.join(factor.toDF("word", "vector"), "word", "left")
        .withColumn("length", idf**2)
        .selectExpr(
            "word", "comments", f"transform({direction}, x -> x * length) AS embedding"
        )
    )
