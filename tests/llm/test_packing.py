import math
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spanloom.llm.corpus import get_tokenizer_path
from spanloom.llm.islands import Island, bin_count_lower_bound
from spanloom.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from spanloom.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    pack_documents,
    build_packing_plan,
)
from spanloom.llm.token_pieces import DocumentEncoder, split_into_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, table

FRAGMENTS = [
    *"aSt' \n\x0bÉßÿŸ1!×😀\xa0\x1c\x85İıΣЖ́<",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return DocumentEncoder(path), Tokenizer.from_file(path)


def assert_encoding_matches_reference(encoders, texts):
    encoder, reference = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def check_sequence_lengths(packed_rows, capacity):
    """Assert that offsets are contiguous and no sequence exceeds capacity; return the lengths."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def generate_triplet_sizes(n_bins, seed=0):
    """Generate `n_bins` size triplets that each sum to 1000, a hard case for greedy bin packing."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@settings(max_examples=100, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_encoding_matches_reference(encoders, texts)


def test_encoding_matches_reference_across_unicode_blocks(encoders):
    code_points = [*range(0x600), *range(0xE000, sys.maxunicode, 997)]
    assert_encoding_matches_reference(
        encoders, [f"{c} a{c}B 1{c}." for c in map(chr, code_points)] + ["ab" * 5000]
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    path = get_tokenizer_path(WORD_TOKENIZER)
    rows = [*EDGE_CASE_ROWS, (1, generate_text(900, 1)), (2, "a " * 63)]
    reference = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed_df = pack_pieces(split_into_pieces(documents(spark, rows), path, 64), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    check_sequence_lengths(packed_rows, 64)
    actual = []
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.piece_offsets
        ids = np.frombuffer(sequence.token_ids, "<u4")[piece.offset :][: piece.length]
        actual.append((piece.doc_id, piece.piece, piece.start, ids.tolist()))
    assert_same_rows(actual, expected)


def test_island_model_outperforms_best_fit_decreasing_across_pools(spark):
    sizes = generate_triplet_sizes(80)
    greedy_bin_count = (
        Island(sizes, 1000, np.random.default_rng(0)).found(1)[0].max() + 1
    )
    invalid_rows = [(None,), (0,), (1001,)]
    pieces_df = table(
        spark, [(size,) for size in sizes.tolist()] + invalid_rows, "length bigint"
    )
    pieces_df = pieces_df.withColumns({"item": lit("extra"), "offset": lit("extra")})
    packed_rows = pack_pieces(
        pieces_df, 1000, EvolutionConfig(pool_pieces=200, children_per_epoch=150)
    ).collect()
    assert {piece.item for piece in packed_rows} == {"extra"}
    assert_same_rows(
        [(piece.length,) for piece in packed_rows if piece.offset is None], invalid_rows
    )
    lengths = check_sequence_lengths(
        [piece for piece in packed_rows if piece.offset is not None], 1000
    )
    assert sum(lengths) == sizes.sum()
    assert len(lengths) <= 86 < greedy_bin_count


@settings(max_examples=100, deadline=None)
@given(
    sizes=st.lists(st.integers(1, 20), min_size=1, max_size=40), seed=st.integers(0, 9)
)
def test_crossover_assigns_each_item_once_and_respects_bounds(sizes, seed):
    island = Island(np.array(sizes), 20, np.random.default_rng(seed))
    greedy = island.found(1)[0]
    one_per_bin = np.arange(len(sizes))
    for child in (island.cross(greedy, one_per_bin), island.cross(one_per_bin, greedy)):
        loads = island.loads(child)
        assert loads.sum() == sum(sizes) and 0 < loads.min() and loads.max() <= 20
        assert (
            len(loads) >= bin_count_lower_bound(np.array(sizes), 20) >= sum(sizes) / 20
        )


def compute_min_bins(sizes, capacity):
    """Return the optimal bin count using bitmask DP over (bin count, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                n_bins, load = best[subset ^ 1 << i]
                candidates.append(
                    (n_bins, load + size)
                    if load + size <= capacity
                    else (n_bins + 1, size)
                )
        best.append(min(candidates))
    return best[-1][0]


@pytest.mark.parametrize("seed", range(3))
def test_packing_is_optimal_for_small_inputs(spark, seed):
    sizes = generate_triplet_sizes(4, seed).tolist()[seed:]
    packed_df = pack_pieces(
        table(spark, [(size,) for size in sizes], "length bigint"), 1000
    )
    assert len(check_sequence_lengths(packed_df.collect(), 1000)) == compute_min_bins(
        sizes, 1000
    )


@settings(max_examples=100, deadline=None)
@given(sizes=st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_lower_bound_never_exceeds_optimal_bin_count(sizes):
    assert bin_count_lower_bound(np.array(sizes), 20) <= compute_min_bins(sizes, 20)


def test_plan_includes_checksum_for_each_piece(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(20_000, 1))]
    expected = []
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece)) for start, piece in pieces
        ]
    plan_df = build_packing_plan(documents(spark, rows))
    assert_same_rows(plan_df.select("doc_id", "start", "length", "ids_crc32"), expected)


def test_empty_corpus_returns_no_sequences(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_corpus_packs_within_one_sequence_of_lower_bound(spark, tiny_dir):
    lengths = check_sequence_lengths(pack_documents(spark, tiny_dir).collect(), 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
