import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from spanloom.llm import jaccard
from spanloom.llm.components import link_components
from spanloom.llm.definitions import JACCARD_GROUPS_SQL
from spanloom.llm.jaccard import drop_near_duplicates, jaccard_components
from spanloom.llm.queries import jaccard_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    min_non_null,
)
from tests.support import assert_same_rows, table


def brute_force(rows, width, threshold):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    pairs = combinations((i for i, shingles in enumerate(shingle_sets) if shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = find_connected_components(range(len(rows)), edges)
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min_non_null(rows[j][0] for j in component),
            len(component),
        )
        for i, component in components.items()
    ]


def test_components_match_brute_force_on_borderline_pairs_chains_and_edge_cases(spark):
    base = generate_text(100, "base")
    words = generate_text(400, "chain").split()
    texts = [apply_random_edits(base, 1 + seed % 3, seed) for seed in range(120)]
    texts += [" ".join(words[start : start + 97]) for start in range(0, 100, 5)]
    texts += [" ".join(words[300:end]) for end in (311, 312, 314)]
    texts += [
        "Two  Words",
        "two\twords",
        "words two",
        "É",
        "é",
        generate_text(20_000, 1),
    ]
    texts += [texts[-1] + " more", *[generate_text(50, "hot")] * 60]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual_df = jaccard_components(documents(spark, rows), 3, 0.9, tile_sets=16)
    assert_same_rows(actual_df, brute_force(rows, 3, 0.9))


def test_candidates_deferred_by_quota_are_processed_later(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_FIRST_QUOTA", 1)
    rng = random.Random(0)
    vocabulary = generate_text(16, "few").split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(4, 11)))) for n in range(200)
    ]
    expected = brute_force(rows, 1, 0.75)
    assert 20 < len({row[2] for row in expected}) < 180
    assert_same_rows(jaccard_components(documents(spark, rows), 1, 0.75), expected)


def test_link_counts_distinguish_chains_from_cliques_and_include_duplicates(spark):
    base = generate_text(40, "base")
    words = generate_text(60, "chain").split()
    long_text = generate_text(5000, "long")
    texts = [" ".join(words[start : start + 40]) for start in (0, 2, 4, 6)]
    texts += [
        long_text,
        apply_random_edits(long_text, 5, 1),
        apply_random_edits(long_text, 5, 2),
    ]
    texts += [base] * 3 + [
        apply_random_edits(base, 1 + seed % 3, seed) for seed in range(40)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    word_sets = [set((text or "").encode().lower().split()) for _, text in rows]
    degrees = [
        sum(10 * len(a & b) >= 9 * len(a | b) for b in word_sets) - 1 if a else 0
        for a in word_sets
    ]
    assert degrees[:7] == [1, 2, 2, 1, 2, 2, 2]
    actual_df = jaccard_components(
        documents(spark, rows), 1, 0.9, tile_sets=8, count_links=True
    )
    assert_same_rows(
        actual_df, [(*row, n) for row, n in zip(brute_force(rows, 1, 0.9), degrees)]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    base = generate_text(200, 0)
    duplicates = [
        (5, base),
        (3, apply_random_edits(base, 1, 1)),
        (None, base),
        (9, base),
    ]
    docs = documents(
        spark, [*duplicates, (4, apply_random_edits(base, 30, 2)), *EDGE_CASE_ROWS]
    )
    expected = [
        duplicates[1],
        (4, apply_random_edits(base, 30, 2)),
        *dict.fromkeys(EDGE_CASE_ROWS),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, documents(spark, expected))


def test_empty_corpus_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)


def test_merges_components_across_tasks(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = link_components(
        table(spark, edges, "a bigint, b bigint"), links_per_task=25
    )
    assert_same_rows(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


def test_report_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(JACCARD_GROUPS_SQL).fetchall()
    assert_same_rows(jaccard_groups(spark, tiny_dir), expected)
