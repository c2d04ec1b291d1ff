"""Test the word vector sums used by the built-in classifier on short and long texts."""

import math

import pytest
from pyspark.sql.functions import col

from spanloom.models.word_vectors import WordClassifier, WordVectors
from spanloom.operators.recommend import classify_spans
from tests.support import assert_same_rows, table

WEIGHTS = [("good", [0.0, 1.0, 0.25]), ("bad", [0.5, 0.0, 2.0])]


def test_vector_sum_uses_array_aggregate_only_for_long_texts(spark):
    vectors = WordVectors(table(spark, WEIGHTS, "word string, vector array<double>"))
    texts = ["", "Good", "so good, bad", "not good but bad and bad", None]
    texts_df = table(spark, [(text,) for text in texts], "theme_text string")
    sums_df = vectors.with_sums(texts_df, col("theme_text"))
    assert_same_rows(
        sums_df.selectExpr("theme_text", "known_tokens", "vector_total[2]"),
        list(zip(texts, [0, 1, 2, 3, None], [0.0, 0.25, 2.25, 4.25, None])),
    )
    classified_df = classify_spans(texts_df, WordClassifier(vectors))
    assert (
        classified_df._jdf.queryExecution().analyzed().toString().count("aggregate(")
        == 1
    )
    positive_row = classified_df.filter("theme_text = 'Good'").first()
    assert positive_row.recommend == "yes"
    assert positive_row.confidence == pytest.approx(
        math.e / (1 + math.e + math.exp(0.25))
    )
