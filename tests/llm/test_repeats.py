import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import bwt
from spanloom.llm.corpus import read_corpus
from spanloom.llm.queries import repeated_passages
from spanloom.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes), min_size=1
)


def brute_force(strings, length):
    """Yield the removed spans and retained bytes for each string."""
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in strings
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(strings, windows):
        removal_mask = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def passage_words(strings, length):
    """Yield the number of words in each string covered by repeated n-grams of `length` words."""
    tokenized = [tuple(data.split()) for data in strings]
    windows = [
        [words[i : i + length] for i in range(len(words) - length + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_windows in windows:
        starts = (i for i, window in enumerate(doc_windows) if counts[window] > 1)
        yield len({pos for start in starts for pos in range(start, start + length)})


@settings(max_examples=200, deadline=None)
@given(strings=STRINGS, depth=st.integers(1, 12))
def test_bwt_merge_returns_lcp_array_of_all_suffixes(strings, depth):
    shards = [
        np.array([*(byte + 1 for byte in data), 0], np.uint16) for data in strings
    ]
    _, lcp = bwt.merge([shard[bwt.suffix_array(shard) - 1] for shard in shards], depth)
    suffixes = sorted(
        data[i:][:depth] for data in strings for i in range(len(data) + 1)
    )
    adjacent_pairs = zip([b"", *suffixes], suffixes)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


@settings(max_examples=200, deadline=None)
@given(
    strings=STRINGS, length=st.integers(1, 8), shard_bytes=st.sampled_from([5, 1000])
)
def test_repeated_ranges_cover_exactly_the_repeated_windows(
    strings, length, shard_bytes
):
    counts = Counter(strings)
    ranges = bwt.find_repeated_ranges(
        pa.array(counts), np.array([*counts.values()]), length, shard_bytes
    )
    covered = {
        (list(counts)[string_idx], pos)
        for string_idx, a, b in zip(*ranges)
        for pos in range(a, b)
    }
    expected = zip(strings, brute_force(strings, length))
    assert covered == {
        (s, pos) for s, (spans, _) in expected for a, b in spans for pos in range(a, b)
    }


@pytest.mark.parametrize("max_anchor_bytes", [1 << 18, 150])
def test_removal_matches_brute_force_on_passages_periodic_text_and_edge_cases(
    spark, max_anchor_bytes
):
    passage = generate_text(30, "passage")
    line = generate_text(4, "line")
    texts = [
        f"{generate_text(9, n)} {passage if n % 2 else line} {generate_text(9, -n)}"
        for n in range(1, 60)
    ]
    texts += [apply_random_edits(passage, 1, n) for n in range(20)]
    texts += [
        "z" * 40,
        "y" * 41,
        "ab" * 30_000,
        "x" * 39,
        "x" * 39,
        generate_text(20, 0) * 2,
    ]
    texts += [
        generate_text(30_000, "long") + passage[:40],
        f"é{'#' * 39}!",
        f"©{'#' * 39}?",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = remove_repeats(
        documents(spark, rows), 40, max_anchor_bytes=max_anchor_bytes
    ).collect()
    expected = brute_force([(text or "").encode() for _, text in rows], 40)
    assert_same_rows(
        [(row.doc_id, row.removed_spans, row.kept_bytes, row.key) for row in actual],
        [(doc_id, *result, "extra") for (doc_id, _), result in zip(rows, expected)],
    )
    retained_by_text = {row.text: (row.kept_bytes, row.kept_text) for row in actual}
    assert retained_by_text[texts[-2]] == (b"\xc3!", "!")
    assert retained_by_text[None] == (b"", "")


def test_counts_words_in_passages_below_removal_threshold(spark):
    texts = [
        "a b c d e f",
        "x a b c d e y",
        "b\tc  d\ne f",
        "c d e f g",
        "o " * 6,
        "q r s t u",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual_df = remove_repeats(documents(spark, rows), passage_words=5)
    expected = passage_words([(text or "").encode() for _, text in rows], 5)
    assert_same_rows(
        actual_df.select("doc_id", "removed_spans", "n_passage_words"),
        [(doc_id, [], count) for (doc_id, _), count in zip(rows, expected)],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir):
    ids, strings = zip(
        *read_corpus(spark, tiny_dir).selectExpr("doc_id", "binary(text)").collect()
    )
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, data, (spans, retained) in zip(
            ids, strings, brute_force(strings, 400)
        )
    ]
    expected = [
        (*row, count) for row, count in zip(expected, passage_words(strings, 51))
    ]
    assert_same_rows(repeated_passages(spark, tiny_dir), expected)
