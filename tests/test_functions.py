import math
import sys
import unicodedata

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from spanloom.functions import arrays, paths, similarity, text
from spanloom.functions.emoji import has_emoji
from spanloom.functions.scores import THRESHOLD_PERCENTS, highest_threshold_passed
from spanloom.operators.tokens import tokenize
from tests import brute_force
from tests.awkward import TEXTS
from tests.support import assert_same_rows, table

ALPHABET = "aAbİΣé候𝓀_1²!.,'“😀\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}   "
ALPHABET += text.WHITE_SPACE[::4]


def test_whitespace_matches_unicode_definition():
    assert list(text.WHITE_SPACE) == [
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    ]


def test_has_emoji_matches_unicode_15(spark):
    assigned = [
        chr(c)
        for c in range(0x20000)
        if unicodedata.category(chr(c)) not in ("Cn", "Cs")
    ]
    standalone_emoji = regex.compile(
        r"[\p{Emoji}--[0-9#*\p{Regional_Indicator}]]", regex.V1
    )
    flagged = table(spark, zip(assigned), "char string").filter(has_emoji("char"))
    assert_same_rows(flagged, zip(filter(standalone_emoji.match, assigned)))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(ALPHABET, max_size=200), min_size=30, max_size=30))
def test_tokens_and_offsets_match_brute_force(spark, texts):
    rows = list(enumerate(texts + TEXTS))
    actual = tokenize(table(spark, rows, "cleaned_comments")).drop("piece")
    expected = [
        (key, token_no, *token)
        for key, comment in rows
        for token_no, token in enumerate(brute_force.tokenise(comment or ""))
    ]
    assert_same_rows(actual, expected)


def test_tokenize_does_not_truncate_long_text(spark):
    comments = table(
        spark, [(1, "so kind. " * 50_000 + "end" + " " * 100_000)], "cleaned_comments"
    )
    last = tokenize(comments).orderBy(desc("token_no")).first()
    assert (last.token_no, last.token, last.start_char) == (150_000, "end", 450_000)


def test_cosine_similarity_of_short_and_long_texts(spark):
    samples = [
        "so so kind",
        "So, kind!",
        "a",
        "",
        "don’t",
        "so kind calm " * 40,
        "calm so so " * 50,
    ]
    pairs = [(a, b) for a in samples for b in samples]
    actual = (
        table(spark, pairs, "a string, b string")
        .selectExpr(
            "*", f"{similarity.wording('a')} AS x", f"{similarity.wording('b')} AS y"
        )
        .selectExpr("a", "b", similarity.cosine("x", "y"))
    )
    assert_same_rows(
        actual, [(a, b, math.sqrt(brute_force.squared_cosine(a, b))) for a, b in pairs]
    )


def test_similarity_cutoff_is_exact_for_large_term_counts(spark):
    pair = spark.range(1).selectExpr(
        "repeat('so ', 40000) a", "repeat('so aa bb cc ', 40000) b"
    )
    actual = pair.selectExpr(
        *(similarity.are_texts_similar("a", "b", percent) for percent in (49, 50))
    )
    assert actual.first() == (True, False)


def test_threshold_comparison_widens_float_scores_to_double(spark):
    grid = np.float32(np.arange(0, 105, 5) / 100)
    scores = np.concatenate(
        [grid, np.nextafter(grid, 0), np.nextafter(grid, 1)]
    ).tolist()
    actual = table(spark, zip(scores), "score float")
    actual = actual.select("score", highest_threshold_passed(col("score")))
    expected = [
        (s, max((p for p in THRESHOLD_PERCENTS if s >= p / 100), default=0))
        for s in scores
    ]
    assert_same_rows(actual, expected)


def test_array_functions_handle_ties_and_edge_cases(spark):
    actual = spark.range(1).selectExpr(
        arrays.max_map_entry("map('z', 2D, 'a', 2D, 'b', 1D)"),
        arrays.max_map_entry("cast(map() AS map<string, double>)"),
        arrays.majority_vote("array('z', 'z', 'b', 'b', 'a')"),
        arrays.softmax("array(5000D, 5000D, -5000D)"),
        arrays.unit_vector("array(0D, 0D)"),
    )
    assert_same_rows(
        actual, [(("z", 2.0), None, ("b", 2), [0.5, 0.5, 0.0], [0.0, 0.0])]
    )


def test_python_and_column_path_classifiers_agree(spark):
    expected = {
        "s3://bucket/a.b/data.PQ": "parquet",
        "in/data.tar.csv": "csv",
        "notes.txt": "csv_if_named",
        "a.csv/": "prefix",
        "in/.csv": "prefix",
        "in/data.": "unsupported",
    }
    assert {path: paths.classify_path(path) for path in expected} == expected
    actual = table(spark, zip(expected), "path string").select(
        "path", paths.classify_path_column(col("path"))
    )
    assert_same_rows(actual, expected.items())
