"""Test the phrase model, logistic classifier and word vectors against simpler baselines."""

import json
from collections import Counter

import numpy as np
import pytest
from spanloom.plans.quality import learning
from spanloom.plans.quality.vectors import learn_word_vectors, nearest_theme_words
from spanloom.training.cooccurrence import cooccurrences
from spanloom.training.factorisation import factorise
from tests.brute_force import tokenise
from tests.support import assert_same_rows, table


def neighbours_on_learnt_vectors(spark, data_dir, output_dir):
    embeddings = learn_word_vectors(spark, data_dir, f"{output_dir}/vectors")
    learning.train_theme_neighbours(spark, data_dir, output_dir, embeddings)
    return embeddings


def read_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def test_cooccurrences_match_brute_force(spark):
    texts = [list("abacabad"), list("aaxb"), [], ["a"], list("dc" * 40)]
    expected = Counter()
    for words in texts:
        for i, j in np.ndindex(len(words), len(words)):
            if 0 < abs(i - j) <= 3 and "x" not in (words[i], words[j]):
                expected[words[i], words[j]] += 4 - abs(i - j)
    vocabulary_df = table(spark, zip("abcd"), "word string")
    actual_df = cooccurrences(
        table(spark, zip(texts), "words array<string>"), vocabulary_df, 3
    )
    assert_same_rows(actual_df, [(*pair, weight) for pair, weight in expected.items()])


def test_factorisation_matches_dense_decomposition(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(40, 40)))[0]
    eigenvalues = np.r_[9, -7, 5, np.full(37, 0.01)]
    entries = [
        (*index, value)
        for index, value in np.ndenumerate(basis * eigenvalues @ basis.T)
    ]
    entries_df = table(spark, entries, "row int, column int, value double")
    vectors = np.array(
        [row.vector for row in sorted(factorise(entries_df, rank=3).collect())]
    )
    expected = basis[:, :3] * abs(eigenvalues[:3]) @ basis[:, :3].T
    assert np.allclose(vectors @ vectors.T, expected, atol=1e-4)


def test_zero_vectors_have_zero_cosine_and_ties_break_alphabetically(spark):
    vectors = {"a": [-1.0, 0.0], "b": [0.0, 0.0], "c": [1.0, 0.0], "d": [1.0, 9.0]}
    labels = [(word.upper(), f"{word} {word} everywhere") for word in vectors] * 5
    nearest_df = nearest_theme_words(
        table(spark, vectors.items(), "word string, embedding array<double>"),
        table(spark, labels, "theme string, theme_text string"),
    )
    assert_same_rows(nearest_df.drop("theme"), zip("abcd", "BADC"))
