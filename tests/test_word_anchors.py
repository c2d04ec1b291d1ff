"""The word model tokenizes short texts once and builds n-grams only where they can meet the threshold."""

import math
import random

from pyspark.sql.functions import col

from spanloom.columns import KEY, SPAN_COLUMNS, TEXT
from spanloom.models.word_spans import WordAnnotator
from spanloom.runtime.session import overridden
from tests import brute_force
from tests.support import assert_same_rows, table


def annotate_texts(spark, texts, weights, threshold):
    words = [
        (word, [("staff", weight)], [0.0], [0.0]) for word, weight in weights.items()
    ]
    themes = table(spark, [("staff", 1, "", threshold)], "theme_models")
    annotator = WordAnnotator(table(spark, words, "model_words"), themes)
    comments = table(spark, enumerate(texts), "cleaned_comments")
    return annotator.annotate(comments, col(TEXT), [KEY])


def test_texts_are_tokenized_once_in_whole_stage_codegen(spark, capsys):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        annotate_texts(spark, ["so kind"], {"kind": 1.0}, 0.5).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    matches = [
        line
        for line in plan_lines
        if "regexp_extract_all" in line and "Generate" not in line
    ]
    assert (
        len(matches) == 1
        and matches[0].count("regexp_extract_all") == 1
        and "*(" in matches[0]
    )


def test_scores_low_weight_words_on_both_sides_of_anchor_for_any_text_length(spark):
    rng = random.Random(0)
    tokens = [" kind", " KIND", " very", " not", "\xa0so", "!", "”", " İyi", " ΟΔΟΣ"]
    texts = [
        "".join(rng.choices(tokens, k=size))
        for size in (1, 3, 70, 95, 105, 128, 129, 700)
    ]
    texts += ["!" * size + " kind" for size in (506, 507, 508)]
    weights = {"kind": 1.0, "very": 0.375, "not": -0.25, "!": 0.125, "οδος": 0.75}
    theme_weights = {word: {"staff": weight} for word, weight in weights.items()}
    expected = [
        (key, *span)
        for key, text in enumerate(texts)
        for span in brute_force.find_word_spans(text, theme_weights, {"staff": 0.5}, 3)
    ]
    assert_same_rows(
        annotate_texts(spark, texts, weights, 0.5).select(KEY, *SPAN_COLUMNS), expected
    )


def test_keeps_span_whose_mean_rounds_up_to_threshold(spark):
    spans = annotate_texts(spark, ["so so so"], {"so": 0.1}, math.nextafter(0.1, 1))
    assert_same_rows(spans.select("theme_text"), [("so so so",)])
