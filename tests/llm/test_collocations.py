import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spanloom.llm.collocations import _min_dice_splits, mine_collocations
from spanloom.llm.definitions import TOP_COLLOCATIONS_SQL
from spanloom.llm.phrase_counts import frequent_phrases
from spanloom.llm.queries import top_collocations
from tests.llm.corpora import EDGE_CASE_ROWS, run_corpus_sql
from tests.support import assert_same_rows, table


def generate_small_vocab_text(n_words, seed):
    """Generate text from a small, skewed vocabulary so phrases reach a threshold at different times."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(40)] + [
        "É",
        "é",
        "W1",
        "longer-than-eight-bytes",
        "😀",
    ]
    words = rng.choices(
        vocabulary, [1 / (n + 1) for n in range(len(vocabulary))], k=n_words
    )
    return "".join(
        word + rng.choice([" "] * 12 + ["\t", "  ", ". ", "\n", "?"]) for word in words
    )


def count_ngrams(rows, max_words):
    counts = Counter()
    for group, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[group, ()] += len(words)
            for width in range(1, max_words + 1):
                starts = range(len(words) - width + 1)
                counts.update((group, words[start : start + width]) for start in starts)
    return counts


def brute_force(rows, min_count):
    counts = count_ngrams(
        [("und" if lang is None else lang, text) for lang, text in rows], 4
    )
    for lang in {lang for lang, _ in counts}:
        freqs = {words: n for (group, words), n in counts.items() if group == lang}
        candidates = {
            words: n for words, n in freqs.items() if len(words) > 1 and n >= min_count
        }
        padded, scored = {words: f" {' '.join(words)} " for words in candidates}, []
        for words, n in candidates.items():
            superphrase_counts = (
                m
                for w, m in candidates.items()
                if w != words and padded[words] in padded[w]
            )
            if 100 * max(superphrase_counts, default=0) < 80 * n:
                splits = [
                    (freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
                ]
                min_split = min(splits, key=lambda split: 2_000_000 * n // sum(split))
                scored.append(
                    (
                        " ".join(words),
                        n,
                        *min_split,
                        freqs[()],
                        2_000_000 * n // sum(min_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored, 1))


@pytest.mark.parametrize(
    ("n_shards", "max_marks"), [(1, 1 << 20), (4, 1 << 20), (2, 64)]
)
def test_frequent_phrase_counts_are_exact(spark, n_shards, max_marks):
    rows = [("ab"[n % 2], generate_small_vocab_text(300, n)) for n in range(60)]
    rows += [("a", "only in one shard " * 9), ("wordless", " " * 3_000_000)]
    rows += [("b", "just reaches the threshold")] * 5 + [
        ("b", "just misses the threshold")
    ] * 4
    texts_df = table(spark, rows, "group string, text string").coalesce(2)
    expected = [
        (group, " ".join(words), n)
        for (group, words), n in count_ngrams(rows, 4).items()
        if n >= 5 or not words
    ]
    assert_same_rows(frequent_phrases(texts_df, 5, 4, n_shards, max_marks), expected)


def test_ranking_matches_brute_force_on_edge_cases(spark):
    rows = [
        (["en", None, "und"][n % 3], generate_small_vocab_text(150, n))
        for n in range(30)
    ]
    rows += [("odd", text) for _, text in EDGE_CASE_ROWS] * 4
    rows += [("ties", "b a. a b. é z. z é. ｚ ｚ. 😀 😀")] * 4 + [
        ("long", "la " * 900_000)
    ]
    colliding_columns = dict.fromkeys(
        ["group", "phrase", "count", "shard", "seed", "rank"], lit(0)
    )
    docs = (
        table(spark, rows, "lang string, text string")
        .coalesce(2)
        .withColumns(colliding_columns)
    )
    assert_same_rows(
        mine_collocations(docs, min_count=4, n_shards=2), brute_force(rows, 4)
    )


def test_scores_are_exact_when_products_overflow_int64(spark):
    phrase_count = 3 * 10**18 - 1
    word_count = 6 * 10**18
    rows = [
        ("en", "a b", phrase_count),
        ("en", "a", word_count),
        ("en", "b", word_count),
    ]
    counts_df = table(spark, rows, "group string, phrase string, count bigint")
    candidates_df = counts_df.filter("phrase = 'a b'").withColumn(
        "words", F.split("phrase", " ")
    )
    assert _min_dice_splits(candidates_df, counts_df).first().score == 499_999


def test_empty_table_returns_no_collocations(spark):
    assert (
        mine_collocations(table(spark, [], "lang string, text string")).collect() == []
    )


def test_report_matches_reference_sql(spark, small_dir):
    report_df = top_collocations(spark, small_dir)
    expected = run_corpus_sql(small_dir, TOP_COLLOCATIONS_SQL)
    assert report_df.columns == expected.column_names and len(expected) > 100
    assert_same_rows(report_df, expected)
