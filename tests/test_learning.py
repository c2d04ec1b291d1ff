"""Test trained models on held-out labels, and calibration and clustering against references."""

import json
import random
from fractions import Fraction

import numpy as np
import pytest

from spanloom.plans.definitions import expand_includes
from spanloom.plans.quality import learning
from spanloom.training.calibration import apply_curves, fit_curves
from spanloom.training.clustering import cluster_embeddings
from spanloom.training.neighbours import project_words
from spanloom.training.span_tagger import tag_spans
from tests.support import (
    assert_same_rows,
    force_multiple_partitions,
    collect_sorted_rows,
    run_sql,
    table,
)


def test_recommend_classifier_accuracy_on_held_out_spans(spark, small_dir, tmp_path):
    predictions_df = learning.train_recommend_classifier(
        spark, small_dir, str(tmp_path)
    )
    sql = "SELECT label_id, recommend FROM labelled_spans WHERE fold = 'test' AND theme_text <> ''"
    assert_same_rows(
        predictions_df.select("label_id", "actual"), run_sql(small_dir, sql)
    )
    pdf = predictions_df.toPandas()
    assert pdf.predicted.isin(["yes", "no", "unsure"]).all()
    assert pdf.confidence.between(1 / 3, 1).all()
    accuracy = (pdf.predicted == pdf.actual)[pdf.actual.notna()].mean()
    assert accuracy >= 0.8
    assert json.loads((tmp_path / "report.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_knn_model_accuracy_on_held_out_spans(spark, small_dir, tmp_path):
    pdf = learning.train_theme_neighbours(spark, small_dir, str(tmp_path)).toPandas()
    assert pdf.label_id.is_unique and pdf.votes.between(1, 5).all()
    assert pdf.predicted.isin(
        json.loads((tmp_path / "model" / "themes.json").read_text())
    ).all()
    assert (pdf.predicted == pdf.actual).mean() >= 0.78


def test_span_model_precision_and_recall_on_held_out_comments(
    spark, small_dir, tmp_path
):
    spans = learning.train_span_models(spark, small_dir, str(tmp_path)).collect()
    texts = dict(collect_sorted_rows(run_sql(small_dir, "FROM cleaned_comments")))
    sql = """SELECT comment_unique_key, theme, theme_start_char, theme_end_char
             FROM labelled_spans WHERE fold = 'test' AND theme IS NOT NULL"""
    labels = collect_sorted_rows(run_sql(small_dir, sql))

    def is_match(a, b):
        overlap = min(a[3], b[3]) - max(a[2], b[2])
        return a[:2] == b[:2] and 2 * overlap >= min(a[3] - a[2], b[3] - b[2])

    def match_rate(sources, targets):
        return np.mean(
            [any(is_match(source, target) for target in targets) for source in sources]
        )

    assert all(
        texts[key][start:end] == text != "" for key, _, start, end, text, _ in spans
    )
    assert all(0.5 <= span.score <= 1 for span in spans)
    assert match_rate(spans, labels) >= 0.7 and match_rate(labels, spans) >= 0.65
    span_length, label_length = (
        np.mean([r[3] - r[2] for r in rows]) for rows in (spans, labels)
    )
    assert 0.6 <= span_length / label_length <= 1.6

    report_df = spark.read.parquet(f"{tmp_path}/accuracy")
    precision = report_df.selectExpr("sum(precision * spans) / sum(spans)").first()[0]
    assert precision == pytest.approx(match_rate(spans, labels))


def test_span_is_not_split_at_page_boundary(spark):
    model = [("very", "Warmth", 0.1), ("kind", "Warmth", 0.9), ("nurse", "Staff", 0.2)]
    texts = [
        (offset, "x " * offset + "very kind nurse x very")
        for offset in (10, 16_382, 16_383)
    ]
    spans_df = tag_spans(
        table(spark, texts, "cleaned_comments"),
        table(spark, model, "word string, theme string, score double"),
    )
    expected = [
        (key, "Warmth", 2 * key, 2 * key + 15, "very kind nurse", 0.9)
        for key, _ in texts
    ]
    assert_same_rows(spans_df, expected)


def test_word_in_single_comment_gets_a_vector(spark):
    vectors_df = project_words(
        table(spark, [(1, "kind staff"), (2, "kind")], "cleaned_comments")
    )
    assert_same_rows(vectors_df.select("word"), [("kind",), ("staff",)])


def fit_isotonic(outcomes):
    """Fit isotonic regression to score-ordered (spans, confirmed) pairs by the max-min formula."""
    spans, confirmed = (np.cumsum([0, *column]).tolist() for column in zip(*outcomes))
    size = len(outcomes)

    def min_precision(first, last):
        stops = range(last + 1, size + 1)
        return min(
            Fraction(confirmed[b] - confirmed[first], spans[b] - spans[first])
            for b in stops
        )

    return [
        float(max(min_precision(first, i) for first in range(i + 1)))
        for i in range(size)
    ]


def append_fitted_values(outcomes):
    """Append the per-theme isotonic fit to each (theme, score, spans, confirmed) row."""
    fitted = []
    for theme in {row[0] for row in outcomes}:
        theme_rows = sorted(row for row in outcomes if row[0] == theme)
        fitted += [
            (*row, value)
            for row, value in zip(
                theme_rows, fit_isotonic([row[2:] for row in theme_rows])
            )
        ]
    return fitted


def test_calibration_curves_are_exact_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (theme, step / 49, span_count, rng.binomialvariate(span_count, 0.2 + step / 99))
        for theme in "ab"
        for step, span_count in enumerate(rng.choices(range(1, 6), k=50))
    ]
    outcomes_df = table(
        spark, rows, "theme string, score double, spans bigint, confirmed bigint"
    )
    with force_multiple_partitions(spark):
        assert_same_rows(
            apply_curves(outcomes_df, fit_curves(outcomes_df)),
            append_fitted_values(rows),
        )


def test_training_candidate_calibration_matches_reference(spark, tiny_dir, tmp_path):
    outcomes = collect_sorted_rows(
        run_sql(tiny_dir, expand_includes("FROM {{score_outcomes}}"))
    )
    assert_same_rows(
        learning.calibrate_span_scores(spark, tiny_dir, str(tmp_path)),
        append_fitted_values(outcomes),
    )
    assert not spark.read.parquet(f"{tmp_path}/curves").isEmpty()


def test_unseen_scores_use_nearest_lower_calibration_step(spark, tiny_dir):
    fitted = append_fitted_values(
        collect_sorted_rows(
            run_sql(tiny_dir, expand_includes("FROM {{score_outcomes}}"))
        )
    )
    sql = "SELECT up_id, theme, list(score) FROM {{filter_span_hits}} WHERE up_id > 0 GROUP BY ALL"

    def compute_expected_hits(theme, scores):
        curve = [(row[1], row[-1]) for row in fitted if row[0] == theme]
        probs = (
            max((p for low, p in curve if low <= s), default=curve[0][1])
            for s in scores
        )
        return sum(probs) if curve else None

    expected = [
        (up_id, theme, len(scores), compute_expected_hits(theme, scores))
        for up_id, theme, scores in collect_sorted_rows(
            run_sql(tiny_dir, expand_includes(sql))
        )
    ]
    assert_same_rows(learning.expected_true_hits(spark, tiny_dir), expected)


def test_unthemed_comments_are_assigned_to_nearest_centroid(spark, small_dir, tmp_path):
    expected = run_sql(
        small_dir, expand_includes("FROM {{unthemed_vectors}} ORDER BY 1")
    )
    actual = learning.cluster_unthemed_comments(spark, small_dir, str(tmp_path))
    actual = actual.orderBy("comment_unique_key").toPandas()
    assert (
        actual.comment_unique_key.tolist() == expected["comment_unique_key"].to_pylist()
    )

    vectors = np.array(expected["embedding"].to_pylist())
    centroids = np.array([vectors[actual.cluster == i].mean(axis=0) for i in range(8)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.99

    clusters = spark.read.parquet(f"{tmp_path}/clusters").orderBy("cluster").collect()
    assert [row.size for row in clusters] == np.bincount(actual.cluster).tolist()
    assert np.allclose([row.mean for row in clusters], centroids) and all(
        c.top_words for c in clusters
    )


def test_clustering_cost_with_many_duplicates_does_not_exceed_baseline(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 0.5, (8, 16))
    noise = rng.normal(0, 0.5, (500, 16))
    vectors = np.vstack([centroids.repeat(5_000, axis=0), noise])
    df = table(spark, zip(vectors.tolist()), "embedding array<double>")
    assignments_df, clusters_df = cluster_embeddings(df, k=8)
    baseline_cost = ((noise[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    assert (
        assignments_df.selectExpr("sum(distance * distance)").first()[0]
        <= baseline_cost
    )
    assert clusters_df.count() == 8


def test_fewer_than_k_distinct_vectors_get_one_cluster_each(spark):
    df = table(spark, [([0.0, 1.0],)] * 3 + [([2.0, 0.0],)], "embedding array<double>")
    assignments_df, _ = cluster_embeddings(df, k=8)
    assert_same_rows(
        assignments_df.select("cluster", "distance"), [(0, 0.0)] * 3 + [(1, 0.0)]
    )
