import random

import pytest

from spanloom.columns import END, KEY, START
from spanloom.operators.cleaning import (
    clean,
    locate_in_text,
    locate_spans,
    span_validation_status,
)
from spanloom.operators.coverage import measure_coverage
from spanloom.operators.groups import SpanGroups
from spanloom.operators.hits import keep_hits
from tests.support import assert_same_rows, table

# (comment, start, end, reported text) -> (validation status, cleaned text, new end, relevant)
CASES = {
    ("Great staff, thanks.", 0, 12, "Great staff,"): ("valid", "Great staff", 11, 1),
    ("So kind!!", 0, 7, "So kind"): ("valid", "So kind!", 8, 1),
    ("Really good..!", 0, 13, "Really good.."): ("valid", "Really good", 11, 1),
    ("ok .", 2, 4, " ."): ("valid", "", 2, 1),
    ("...!", 0, 3, "..."): ("valid", "", 0, 1),
    ("a!?", 0, 2, "a!"): ("valid", "a!?", 3, 1),
    ("a?", 1, 1, ""): ("valid", "?", 2, 1),
    ("", 0, 0, ""): ("valid", "", 0, 1),
    ("nice”\xa0ok", 0, 6, "nice”\xa0"): ("valid", "nice”", 5, 1),
    ("Love it 😀.", 0, 10, "Love it 😀."): ("valid", "Love it 😀", 9, 0),
    ("x" * 2048, 2048, 2048, ""): ("valid", "", 2048, 1),
    ("x" * 4096 + "!", 2, 4096, "x" * 4094): ("valid", "x" * 4094 + "!", 4097, 1),
    ("abc", 2, 9, "c."): ("bad_offsets", "c.", 9, 1),
    ("abc", 0, 2**31 - 1, "a"): ("bad_offsets", "a", 2**31 - 1, 1),
    ("abc", -1, 2, "ab"): ("bad_offsets", "ab", 2, 1),
    ("abc", 2, 1, ""): ("bad_offsets", "", 1, 1),
    ("ab!", 0, 2, "AB"): ("text_differs", "AB", 2, 1),
    (None, 0, 1, "🙏"): ("no_text", "🙏", 1, 0),
}


@pytest.mark.parametrize("max_spans", [10, 0], ids=["compact", "crowded"])
def test_validates_and_cleans_spans(spark, max_spans):
    comments = [(key, case[0]) for key, case in enumerate(CASES)]
    spans = [(key, *case[1:]) for key, case in enumerate(CASES)]
    spans = table(
        spark, spans, f"{KEY} bigint, {START} int, {END} int, theme_text string"
    )
    located = locate_spans(
        SpanGroups.split(spans, max_spans=max_spans),
        table(spark, comments * 2, "cleaned_comments"),
    )
    cleaned = clean(located.rows().withColumn("verdict", span_validation_status()))
    expected = [(key, *outcome) for key, outcome in enumerate(CASES.values())]
    assert_same_rows(
        cleaned.select(KEY, "verdict", "theme_text", END, "relevant"), expected
    )


def test_cleans_spans_with_string_offsets(spark):
    rows = [("kind, yes", "0", "5", "kind,", 1), ("kind, yes", "zero", "5", "kind,", 0)]
    schema = (
        f"body string, {START} string, {END} string, theme_text string, relevant int"
    )
    cleaned = clean(locate_in_text(table(spark, rows, schema), "body")).drop("body")
    assert_same_rows(
        cleaned, [("0", "4", "kind", 1, True), ("zero", "5", "kind,", 0, False)]
    )


def test_keep_hits_applies_thresholds_and_exclusions(spark):
    themes = [("high", 0, "", 0.9), ("low", 1, "", 0.4), ("open", 2, "", None)]
    themes = table(spark, themes, "theme_models")
    rows = [
        ("high", "just under", 0.9),
        ("low", "just over", 0.4),
        ("open", "default", 0.5),
        ("unlisted", "under default", 0.49),
        ("low", "FINE", 1.0),
        ("low", "fine ", 1.0),
        ("low", "", 1.0),
    ]
    spans = table(spark, rows, "theme string, theme_text string, score float")
    exclusions = table(spark, [("\xa0Fine\t",), ("  ",)], "exclusion_lines")
    expected = ["just over", "default", "fine ", ""]
    assert_same_rows(
        keep_hits(spans, themes, exclusions).select("theme_text"), zip(expected)
    )
    assert_same_rows(
        keep_hits(spans, themes).select("theme_text"), zip([*expected, "FINE"])
    )


def test_coverage_is_independent_of_page_boundaries(spark):
    rng = random.Random(0)
    starts = [(rng.randrange(25), rng.randrange(50)) for _ in range(100)]
    spans = [(key, start, start + rng.randrange(11)) for key, start in starts]
    expected = []
    for key in range(26):
        covered = {
            i
            for span_key, start, end in spans
            if span_key == key
            for i in range(start, end)
        }
        mask = "".join("x" if i in covered else " " for i in range(60))
        expected.append(
            (key, 60, len(covered), len(mask.split()), len(max(mask.split("x"))))
        )
    actual = measure_coverage(
        table(spark, spans, f"{KEY} bigint, {START} int, {END} int"),
        spark.range(26).selectExpr(f"id AS {KEY}", "60 AS text_chars"),
        page_chars=7,
    )
    assert_same_rows(actual, expected)
