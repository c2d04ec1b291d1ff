"""The built-in span model: short runs of tokens, scored by their words' weights for a theme."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    raise_error,
    when,
)

from spanloom.columns import END, END_TOKEN, START, START_TOKEN
from spanloom.functions.text import strip_leading
from spanloom.operators.hits import threshold_or_default
from spanloom.operators.tokens import end_of_pieces, token_passages
from spanloom.runtime.sizing import broadcast_if_small

MAX_SPAN_TOKENS = 3

# A mean can be rounded up to the threshold although every weight lies just below it.
_ANCHOR_SHARE = 1 - 1e-9


def _weight_column_name(offset: int) -> str:
    return (
        f"weight_{'before' if offset < 0 else 'after'}_{abs(offset)}"
        if offset
        else "weight"
    )


def _normalise_word(piece: Column) -> Column:
    # A join key that can be null would be computed once more, for a filter ahead of the join.
    return coalesce(lower(strip_leading(piece)), lit(" "))


class WordAnnotator:
    """Scores every run of up to `max_tokens` tokens by its mean word weight, for every theme.

    `words` has `word` and `theme_weights`. Thresholds are positive, and a mean reaches one only if
    one of its weights does. Runs are therefore built only around such *anchors*, each run around
    its first one. With the words broadcast, all themes are annotated in one pass and nothing is
    shuffled.
    """

    def __init__(
        self, words: DataFrame, themes: DataFrame, max_tokens: int = MAX_SPAN_TOKENS
    ):
        threshold = threshold_or_default()
        refusal = raise_error("The word-weight model needs thresholds above 0")
        positive = when(threshold > 0, threshold).otherwise(refusal)
        themes = broadcast_if_small(
            themes.select("theme", "theme_ord", positive.alias("threshold"))
        )
        weighted = words.filter("size(theme_weights) > 0 AND word != ' '")
        weighted = weighted.selectExpr(
            "word", "map_from_entries(theme_weights) AS weights"
        )
        anchors = (
            weighted.selectExpr("word", "explode(weights) AS (theme, weight)")
            .join(themes, "theme")
            .withColumn("anchor_weight", col("threshold") * _ANCHOR_SHARE)
            .filter("weight >= anchor_weight")
        )
        self._words = broadcast_if_small(weighted)
        self._anchor_words = broadcast_if_small(anchors)
        self._max_tokens = max_tokens

    def _anchors(self, passages: DataFrame) -> DataFrame:
        """One row per anchor and theme, with that theme's weights of the tokens near it."""
        anchors = passages.selectExpr(
            "*", "posexplode_outer(pieces) AS (anchor, piece)"
        )
        anchors = anchors.withColumn("word", _normalise_word(col("piece")))
        anchors = anchors.join(self._anchor_words, "word").drop("piece")
        for offset in filter(None, range(1 - self._max_tokens, self._max_tokens)):
            anchors = (
                anchors.withColumn(
                    "word", _normalise_word(get("pieces", col("anchor") + offset))
                )
                .join(self._words, "word", "left")
                .withColumn(
                    _weight_column_name(offset),
                    expr("nvl(try_element_at(weights, theme), 0)"),
                )
                .drop("weights")
            )
        return anchors

    def _passing_runs(self, anchors: DataFrame) -> DataFrame:
        """One row per run that passes: `lead` lighter tokens, the anchor, and `tail` more."""
        shapes = ", ".join(
            f"struct({lead} AS lead, {tail} AS tail, {lead + 1 + tail} AS width)"
            for lead in range(self._max_tokens)
            for tail in range(self._max_tokens - lead)
        )
        total = " + ".join(
            f"if({offset} BETWEEN -lead AND tail, {_weight_column_name(offset)}, 0)"
            for offset in range(1 - self._max_tokens, self._max_tokens)
        )
        is_own_run = (
            "first >= 0 AND first < own_pieces AND first + width <= size(pieces)"
        )
        for steps in range(1, self._max_tokens):
            is_own_run += f" AND (lead < {steps} OR {_weight_column_name(-steps)} < anchor_weight)"
        return (
            anchors.selectExpr("*", f"inline(array({shapes}))")
            .selectExpr("*", "anchor - lead AS first", f"({total}) / width AS score")
            .filter(f"{is_own_run} AND score >= threshold")
        )

    def annotate(self, rows: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
        passages = token_passages(rows, text, keep, lookahead=self._max_tokens)
        parts = (
            f"if(width > {n}, get(pieces, first + {n}), '')"
            for n in range(self._max_tokens)
        )
        return (
            self._passing_runs(self._anchors(passages))
            .withColumn("run", concat(*map(expr, parts)))
            .withColumns(
                {
                    "theme_text": strip_leading("run"),
                    END: end_of_pieces("first + width"),
                }
            )
            .selectExpr(
                *keep,
                "theme",
                "theme_text",
                f"{END} - length(theme_text) AS {START}",
                END,
                f"first_token + first AS {START_TOKEN}",
                f"first_token + first + width AS {END_TOKEN}",
                "score",
                "theme_ord",
                f"bigint(first_token + first) * {self._max_tokens} + width AS span_no",
                "theme_text AS found_text",
                "left(get(pieces, first + width), 1) AS next_char",
            )
        )
