import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spanloom.llm.hamming import (
    _entry_struct_expr,
    _HammingIndex,
    find_fingerprint_pairs,
    with_neighbour_counts,
)
from spanloom.llm.queries import fingerprint_neighbours
from spanloom.llm.simhash import (
    BITS,
    fingerprint_columns,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, table

BASE = generate_text(400, 0)
ROWS = [
    (1, BASE),
    (2, apply_random_edits(BASE, 4, 1)),
    (3, generate_text(400, 1)),
    (4, f"{BASE.upper()} " * 500),
]


def hamming_distance(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_fingerprints_match_weighted_majority_of_term_hash_bits(spark):
    fingerprints_df = with_fingerprints(documents(spark, ROWS + EDGE_CASE_ROWS))
    assert "Python" not in get_executed_plan(fingerprints_df)
    rows = fingerprints_df.collect()
    assert [row.digest for row in rows] == ["extra"] * len(ROWS + EDGE_CASE_ROWS)
    fingerprints = {row.doc_id: row.fingerprint for row in rows}

    terms_df = table(spark, [(term,) for term in set(BASE.split())], "term string")
    hashes = terms_df.selectExpr(
        "length(term)", "xxhash64(term, 0)", "xxhash64(term, 1)"
    ).collect()
    votes = (
        sum(row[0] if row[hash_idx] >> 63 - bit & 1 else -row[0] for row in hashes)
        for hash_idx in (1, 2)
        for bit in range(BITS // 2)
    )
    assert f"{int(fingerprints[1], 16):0{BITS}b}" == "".join(
        str(int(vote > 0)) for vote in votes
    )
    assert fingerprints[4] == fingerprints[1]
    assert (
        hamming_distance(fingerprints[1], fingerprints[2])
        < BITS / 8
        < BITS / 3
        < hamming_distance(fingerprints[1], fingerprints[3])
    )
    assert fingerprints[-1] == fingerprints[-2] == fingerprints[-3] == "0" * (BITS // 4)


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_size"), [(4, 3, 256), (6, 1, 7), (0, 1, 7)]
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, radius, key_blocks, tile_size
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(BITS) for _ in range(5)] + [0] * 3
    values = (
        centre ^ sum(1 << bit for bit in rng.sample(range(BITS), rng.randrange(5)))
        for centre in centres * 25
    )
    fingerprints = [f"{value:0{BITS // 4}x}" for value in values]
    fingerprints_df = table(
        spark, [(value,) for value in [*fingerprints, None]], "fingerprint string"
    )
    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    actual_df = find_fingerprint_pairs(fingerprints_df, radius, key_blocks, tile_size)
    assert "Python" not in get_executed_plan(actual_df)
    assert_same_rows(
        actual_df.select("*", fingerprint_similarity("a", "b")),
        [(*pair, 1 - pair[2] / BITS) for pair in pairs if pair[2] <= radius],
    )


def build_skewed_fingerprints():
    """Return random fingerprints sharing one block, some near-duplicates, and a dense cluster."""
    rng = random.Random(0)

    def flip_random_bits(value, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(BITS), rng.randint(0, max_flips))
        )

    values = [rng.getrandbits(BITS - 24) << 24 for _ in range(300)]
    values += [flip_random_bits(value, 4) for value in values[:100]]
    values += [flip_random_bits((1 << BITS) - 1, 2) for _ in range(80)]
    return [f"{value:0{BITS // 4}x}" for value in values]


def test_neighbour_counts_match_brute_force(spark):
    fingerprints = build_skewed_fingerprints()
    rows = [*enumerate(fingerprints), (0, fingerprints[0]), (None, fingerprints[1])]
    fingerprints_df = table(
        spark, [*rows, (-1, None)], "doc_id bigint, fingerprint string"
    )
    fingerprints_df = fingerprints_df.withColumns(
        {name: lit("extra") for name in ("n_near", "n", "entry")}
    )
    actual_df = with_neighbour_counts(
        fingerprints_df, radius=3, key_blocks=1, tile_size=8
    )
    assert "Python" not in get_executed_plan(actual_df)
    expected = [(-1, None, "extra", "extra", None, None)]
    for doc_id, fingerprint in rows:
        neighbour_ids = [
            other_id
            for other_id, other in rows
            if hamming_distance(fingerprint, other) <= 3
        ]
        min_id = min(other_id for other_id in neighbour_ids if other_id is not None)
        expected.append(
            (doc_id, fingerprint, "extra", "extra", len(neighbour_ids) - 1, min_id)
        )
    assert_same_rows(actual_df, expected)


def test_splits_skewed_bucket_but_not_dense_cluster(spark):
    fingerprints_df = table(
        spark,
        [(value,) for value in set(build_skewed_fingerprints())],
        "fingerprint string",
    )
    unsplit_df, split_df = _HammingIndex(3, 1, 8).buckets(
        fingerprints_df.selectExpr(_entry_struct_expr())
    )
    assert 32 < unsplit_df.agg(F.max("count")).first()[0] <= 80
    assert split_df.agg(F.max("count")).first()[0] <= 4


def test_near_duplicate_texts_without_spaces_have_similar_fingerprints(spark):
    rng = random.Random(0)
    base, unrelated = (
        "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(2000)) for _ in "ab"
    )
    rows = [
        (1, base, f"{base[:900]}😀{base[901:]}", unrelated),
        (2, unrelated, unrelated, unrelated),
    ]
    versions_df = table(
        spark, [*rows, (3, None, " ", "")], "digest int, a string, b string, c string"
    )
    actual = sorted(
        fingerprint_columns(versions_df, ["a", "b"], repeating=["c"]).collect()
    )
    assert (
        hamming_distance(actual[0].a, actual[0].b)
        < BITS / 12
        < BITS / 3
        < hamming_distance(actual[0].a, actual[0].c)
    )
    assert actual[1:] == [(2, *[actual[0].c] * 3), (3, *["0" * (BITS // 4)] * 3)]


def test_empty_corpus_returns_no_pairs(spark):
    assert (
        with_neighbour_counts(with_fingerprints(documents(spark, []))).collect() == []
    )
    assert (
        find_fingerprint_pairs(with_fingerprints(documents(spark, []))).collect() == []
    )


@pytest.mark.parametrize("radius", [4, 12])
def test_report_counts_exact_and_near_duplicates(spark, tiny_dir, radius):
    rows = (
        fingerprint_neighbours(spark, tiny_dir, radius).orderBy(col("doc_id")).collect()
    )
    for row in rows:
        neighbour_ids = [
            other.doc_id
            for other in rows
            if hamming_distance(row.fingerprint, other.fingerprint) <= radius
        ]
        assert (row.n_near, row.first_near_id) == (
            len(neighbour_ids) - 1,
            neighbour_ids[0],
        )
    assert any(row.n_near for row in rows)


def test_report_finds_near_duplicates_beyond_hamming_distance_four(spark, tmp_path):
    texts = [generate_text(200, seed) for seed in range(20)]
    texts += [apply_random_edits(text, 3, seed) for seed, text in enumerate(texts)]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(fingerprint_neighbours(spark, str(tmp_path)).collect())
    assert (
        max(
            hamming_distance(a.fingerprint, b.fingerprint)
            for a, b in zip(rows, rows[20:])
        )
        > 4
    )
    assert [(row.n_near, row.first_near_id) for row in rows] == [
        (1, n % 20) for n in range(40)
    ]


def test_prunes_bucket_entries_without_neighbours_before_tiling(spark):
    values = [0, 0b111, (1 << 40) - 1, ((1 << 40) - 1) << 30]
    fingerprints_df = table(
        spark, [(f"{value:0{BITS // 4}x}",) for value in values], "fingerprint string"
    )
    bucketed_df = fingerprints_df.selectExpr(
        _entry_struct_expr(), "5L AS bucket", "array(1L) AS path"
    )
    matched_df = (
        _HammingIndex(12, 2, 8)
        .with_partners(bucketed_df)
        .selectExpr("entry.w0 + entry.w1", "count")
    )
    assert_same_rows(matched_df, [(0, 2), (0b111, 2)])
