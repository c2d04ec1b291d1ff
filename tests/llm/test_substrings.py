import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm.batches import lengths_to_offsets
from spanloom.llm.definitions import SEEN_PASSAGES_SQL
from spanloom.llm.fm_index import FMIndex, WaveletTree
from spanloom.llm.queries import seen_passages
from spanloom.llm.substrings import remove_seen_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows

WORD = re.compile("[^ \t-\r]+")


def numbered_strings(alphabet):
    return st.lists(
        st.tuples(st.integers(-2, 3), st.text(alphabet, max_size=25)), min_size=1
    )


def as_arrays(docs):
    symbols = np.array([ord(char) - 96 for _, text in docs for char in text], np.int32)
    doc_ids, texts = zip(*docs)
    return symbols, lengths_to_offsets(list(map(len, texts))), np.array(doc_ids)


def brute_force(rows, window):
    """Yield the word count, removed spans and remaining words for each row."""
    word_lists = [tuple(WORD.findall(text or "")) for _, text in rows]
    min_doc_id_by_ngram = {}
    docs_with_id = [
        (row[0], words) for row, words in zip(rows, word_lists) if row[0] is not None
    ]
    for doc_id, words in sorted(docs_with_id):
        for start in range(len(words) - window + 1):
            min_doc_id_by_ngram.setdefault(words[start : start + window], doc_id)
    for (doc_id, _), words in zip(rows, word_lists):
        mask = bytearray(len(words))
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[words[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield len(words), spans, [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]


@settings(max_examples=300, deadline=None)
@given(indexed=numbered_strings("abd"), streamed=numbered_strings("abcdz"))
def test_matching_statistics_return_longest_match_in_lower_id_documents(
    indexed, streamed
):
    streamed += indexed
    expected = [
        sum(
            any(
                text[start:end] in other
                for other_id, other in indexed
                if other_id < doc_id
            )
            for end in range(start + 1, len(text) + 1)
        )
        for doc_id, text in streamed
        for start in range(len(text))
    ]
    index = FMIndex(*as_arrays(indexed))
    assert index.matching_statistics(*as_arrays(streamed)).tolist() == expected


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = rng.permutation(5_000)[rng.zipf(1.6, 200_000) % 5_000]
    counts = np.bincount(sequence, minlength=5_000)
    tree = WaveletTree(sequence, lengths_to_offsets(counts))
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, len(sequence) + 1, 300)
    expected = [
        np.count_nonzero(sequence[:i] == symbol)
        for symbol, i in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    entropy = -np.log2(counts[sequence] / len(sequence)).mean()
    # The rank directory adds 50% overhead to the bit vector.
    assert 8 * tree.bits.nbytes / len(sequence) < 1.5 * (entropy + 2) < np.log2(5_000)


@pytest.mark.parametrize(
    ("window", "max_anchor_bytes"), [(12, 1 << 18), (12, 200), (1, 200)]
)
def test_passage_deduplication_handles_periodic_text_and_edge_cases(
    spark, window, max_anchor_bytes
):
    passage = generate_text(30, "passage")
    line = generate_text(11, "line")
    texts = [
        f"{generate_text(9, n)} {passage if n % 2 else line}\n{generate_text(9, -n)}"
        for n in range(1, 60)
    ]
    texts += [apply_random_edits(passage, 1, n) for n in range(20)] + [
        passage.replace(" ", "\t\r\n")
    ]
    texts += [
        "la " * 12,
        "la " * 11,
        "la la li " * 400,
        "li la la " * 9,
        generate_text(20, 0) * 2,
    ]
    texts += [f"{generate_text(400_000, 'long')} {passage.upper()} {passage}"]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, passage),
        (1, texts[0]),
        (1, texts[0]),
    ]
    rows += [
        (None, generate_text(20, "null")),
        (500, generate_text(20, "null")),
        *[(501, generate_text(20, "tie"))] * 2,
    ]
    docs = documents(spark, rows)
    actual = remove_seen_passages(
        docs, window, max_anchor_bytes=max_anchor_bytes
    ).collect()
    assert_same_rows(
        [
            (r.doc_id, r.n_words, r.removed_spans, WORD.findall(r.kept_text), r.key)
            for r in actual
        ],
        [
            (row[0], *result, "extra")
            for row, result in zip(rows, brute_force(rows, window))
        ],
    )
    assert all(
        row.kept_text == (row.text or "") for row in actual if not row.removed_spans
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_seen_passages(documents(spark, [])).collect() == []


def test_seen_passages_report_matches_reference_sql(spark, small_dir):
    report = seen_passages(spark, small_dir)
    expected = run_corpus_sql(small_dir, SEEN_PASSAGES_SQL)
    assert report.columns == expected.column_names and any(
        expected["n_removed"].to_pylist()
    )
    assert_same_rows(report, expected)
