from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spanloom.models import search
from spanloom.models.neighbours import NeighbourModel
from spanloom.models.plugins import PluginClassifier, PluginEncoder
from spanloom.models.word_vectors import WordEncoder, WordVectors
from spanloom.operators.recommend import classify_spans
from spanloom.plans.definitions import expand_includes
from spanloom.plans.spans.texts import approx_nearest_examples, embed_span_texts
from spanloom.plans.warehouse import Warehouse
from tests.awkward import TEXTS
from tests.support import assert_same_rows, run_sql, table


def test_joined_vocabulary_matches_inline_lookup(spark, awkward_dir):
    words = Warehouse(spark, awkward_dir).model_words.selectExpr(
        "word", "embedding AS vector"
    )
    texts = table(spark, zip(TEXTS * 2), "text string")
    inline_df, joined_df = (
        WordEncoder(WordVectors(words, max_inline_words=limit)).embed_counted(
            texts, col("text")
        )
        for limit in (100, 2)
    )
    assert_same_rows(joined_df, inline_df)


@pytest.mark.parametrize(("max_broadcast", "k"), [(100, 5), (100, 50), (3, 5)])
def test_neighbour_votes_with_many_ties(spark, monkeypatch, max_broadcast, k):
    monkeypatch.setattr(search, "POINTS_PER_BLOCK", 7)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 2)
    rng = np.random.default_rng(0)
    points = [
        (-n, rng.integers(0, 4, 2).tolist(), "abc"[rng.integers(3)]) for n in range(40)
    ]
    texts = ["", "a", "ab", "aab", "bbb", "ab"]

    def embed(text):
        return [float(text.count("a")), float(text.count("b"))]

    def compute_expected_vote(text):
        ranked = sorted(
            points, key=lambda p: (np.linalg.norm(np.subtract(p[1], embed(text))), p[0])
        )
        counts = Counter(label for *_, label in ranked[:k])
        return (
            text,
            *max(sorted(counts.items()), key=lambda entry: entry[1]),
            ranked[0][0],
        )

    encoder = PluginEncoder(lambda: lambda batch: map(embed, batch))
    model = NeighbourModel(
        encoder, table(spark, points, "theme_neighbours"), k, max_broadcast
    )
    votes_df = model.vote(table(spark, zip([*texts, None]), "text string"), col("text"))
    assert_same_rows(
        votes_df.selectExpr("text", "label", "votes", "neighbours[0].ref_id"),
        [*map(compute_expected_vote, texts), (None, None, None, None)],
    )


def test_classifies_spans_with_plugin_classifier(spark):
    probabilities = {
        "tie": {"no": 0.5, "maybe": 0.5},
        "clear": {"no": 0.1, "yes": 0.9},
        "silent": {},
    }
    rows = [("tie", 1), ("clear", 1), ("clear", 0), ("silent", 1), ("", 1), (None, 1)]
    classified_df = classify_spans(
        table(spark, rows, "theme_text string, relevant int"),
        PluginClassifier(lambda: lambda texts: [probabilities[text] for text in texts]),
    )
    expected = [("no", 0.5), ("yes", 0.9)] + [(None, None)] * 4
    assert_same_rows(
        classified_df, [row + prediction for row, prediction in zip(rows, expected)]
    )


def test_embeds_texts_with_plugin_encoder(spark, awkward_dir):
    encoder = PluginEncoder(
        lambda: lambda texts: np.array([[len(t)] for t in texts], np.float32)
    )
    embedded_df = embed_span_texts(spark, awkward_dir, encoder)
    assert embedded_df.columns == embed_span_texts(spark, awkward_dir).columns
    assert all(row.embedding == [len(row.theme_text)] for row in embedded_df.collect())


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approximate_search_has_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def load_embeddings(source):
        sql = expand_includes(
            "FROM {{text_vectors(%s)}} WHERE known_tokens > 0" % source
        )
        return {
            row["theme_text"]: row["embedding"]
            for row in run_sql(data_dir, sql).to_pylist()
        }

    queries = load_embeddings("span_candidates")
    examples = load_embeddings("labelled_spans")
    id_lookup = run_sql(
        data_dir, "SELECT theme_text, min(label_id) FROM labelled_spans GROUP BY 1"
    )
    label_ids = list(map(dict(zip(*id_lookup.to_pydict().values())).get, examples))
    matrix = np.array(list(examples.values()))

    neighbours = (
        approx_nearest_examples(spark, data_dir).toPandas().sort_values("position")
    )
    assert set(neighbours.theme_text) == set(queries)
    true_positives = 0
    for text, indices in neighbours.groupby("theme_text").indices.items():
        ids, distances = (
            neighbours.label_id.values[indices],
            neighbours.distance.values[indices],
        )
        exact_distances = np.linalg.norm(matrix - queries[text], axis=1)
        assert (
            neighbours.position.values[indices].tolist() == [1, 2, 3, 4, 5]
            and len(set(ids)) == 5
        )
        assert np.allclose(
            distances,
            np.sort(exact_distances[[label_ids.index(i) for i in ids.tolist()]]),
        )
        true_positives += (distances <= np.sort(exact_distances)[4] + 1e-6).sum()
    assert true_positives / len(neighbours) >= 0.95


def test_uses_two_level_index_when_centroids_exceed_broadcast_limit(spark):
    vectors = np.random.default_rng(0).random((3_000, 3))
    points = table(
        spark, enumerate(vectors.tolist()), "ref_id bigint, embedding array<double>"
    )
    queries = points.where("ref_id < 100").toDF("query_id", "embedding")
    neighbours = search.search_approximately(
        queries, points, 3, max_broadcast_centres=10
    ).collect()
    kth_distances = np.sort(np.linalg.norm(vectors[:100, None] - vectors, axis=2))[:, 2]
    assert (
        sum(row.distance <= kth_distances[row.query_id] + 1e-9 for row in neighbours)
        >= 0.95 * 300
    )


def test_two_level_index_maintains_recall_on_text_embeddings(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    embedded_df = warehouse.encoder().embed(warehouse.candidates, col("theme_text"))
    vectors = np.array(
        sorted(row[0] for row in embedded_df.select("embedding").distinct().collect())
    )
    ref_vectors = np.delete(vectors, np.s_[::40], axis=0)
    query_vectors = vectors[::40]
    points = table(
        spark, enumerate(ref_vectors.tolist()), "ref_id bigint, embedding array<double>"
    )
    queries = table(
        spark,
        enumerate(query_vectors.tolist()),
        "query_id bigint, embedding array<double>",
    )
    neighbours = search.search_approximately(
        queries, points, 5, max_broadcast_centres=16
    ).collect()
    kth_distances = [
        np.sort(np.linalg.norm(ref_vectors - vector, axis=1))[4]
        for vector in query_vectors
    ]
    assert len(ref_vectors) > 17**2
    assert sum(
        row.distance <= kth_distances[row.query_id] + 1e-9 for row in neighbours
    ) >= 0.9 * 5 * len(query_vectors)
