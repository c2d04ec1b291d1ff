"""Rules for detecting span overlaps, choosing the winner and relabelling it.

Each rule is defined once, as Spark SQL over span profile structs, and shared by the plans for
compact and crowded (oversized) groups.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, lit, regexp_like, when

from spanloom.columns import END, START
from spanloom.functions.evaluation import evaluate_once
from spanloom.functions.similarity import are_texts_similar
from spanloom.functions.text import normalise, words
from spanloom.models.interfaces import ThemePredictor

# Two texts are similar if their cosine similarity is strictly above this percentage.
DEFAULT_CUTOFF_PCT = 70

# Maps span columns to their field names in the profile struct.
PROFILE_FIELDS = {
    START: "start",
    "place": "place",
    END: "end",
    "theme": "theme",
    "theme_text": "text",
}


def profile(*extra_fields: str) -> str:
    """Return SQL for a struct of the fields the rules use, which sorts by `start`, then `place`.

    `place` is the span's position in span order, unique across the table.
    """
    fields = (f"{column} AS {field}" for column, field in PROFILE_FIELDS.items())
    return (
        f"struct({', '.join([*fields, 'length(theme_text) AS length', *extra_fields])})"
    )


def touch(a: str, b: str) -> str:
    """Return a SQL predicate for whether two character ranges intersect, endpoints included."""
    return f"({a}.end >= {b}.start AND {b}.end >= {a}.start)"


def overlap(a: str, b: str, cutoff_pct: int) -> str:
    """Return a SQL predicate for whether two spans have intersecting ranges and similar texts."""
    return (
        f"({touch(a, b)} AND {are_texts_similar(f'{a}.text', f'{b}.text', cutoff_pct)})"
    )


def beats(a: str, b: str) -> str:
    """Return a SQL predicate for whether `a` outranks `b`: longer text, then earlier `place`."""
    return f"({a}.length > {b}.length OR ({a}.length = {b}.length AND {a}.place < {b}.place))"


def rank(span: str) -> str:
    """Return a SQL sort key that orders a span before those it beats."""
    return f"struct(-{span}.length AS shortness, {span}.place AS place)"


def theme_at_comparison(span: str, relabelled_at: str, partner_position: str) -> str:
    """Return SQL for a span's theme at the time it is compared with a partner.

    Pairs are ordered by their earlier span, then their later one, so every span is compared with
    its partners in span order. It is relabelled at most once, to its predicted label. Its history
    is therefore captured by `relabelled_at`: the position of the triggering partner, or null.
    """
    return f"if({relabelled_at} < {partner_position}, {span}.label, {span}.theme)"


@dataclass(frozen=True)
class Relabelling:
    """Policy for relabelling the winner of a cross-theme overlap with the label `model` predicts.

    With `match="text"` the winner is relabelled if the label equals the text of either span. With
    `match="theme"` it is relabelled if the label equals the loser's theme.
    """

    model: ThemePredictor
    match: Literal["text", "theme"] = "text"

    def __post_init__(self) -> None:
        if self.match not in ("text", "theme"):
            raise ValueError(f"match must be 'text' or 'theme', not {self.match!r}")

    @property
    def shows_in_wording(self) -> bool:
        """Whether a span's text alone can rule out relabelling, as `with_labels` requires."""
        return self.match == "text" and self.model.labels is not None

    def mentions_label(self) -> Column:
        """Return a predicate for whether a span's text makes it eligible for relabelling.

        A winner shares a word with its loser. For a label to equal either text, the winner's
        normalised text must therefore contain a word of that label, which few spans do.
        """
        label_words = words(normalise(lit(" ".join(self.model.labels))))
        return regexp_like(normalise("theme_text"), array_join(label_words, "|"))

    def with_labels(self, spans: DataFrame) -> DataFrame:
        """Add the predicted `label`, skipping inference for spans that cannot be relabelled."""
        text = when(self.mentions_label(), col("theme_text"))
        spans = spans.withColumn("label_text", evaluate_once(text))
        return self.model.predict(spans, col("label_text")).drop("label_text")

    def turns(self, winner: str, loser: str, loser_theme: str) -> str:
        """Return a SQL predicate for whether this pair relabels a not yet relabelled winner."""
        targets = (
            f"{winner}.text, {loser}.text" if self.match == "text" else loser_theme
        )
        theme_differs = f"{winner}.theme NOT IN ({winner}.label, {loser_theme})"
        return f"({winner}.label IS NOT NULL AND {theme_differs} AND {winner}.label IN ({targets}))"

    def may_turn(self, winner: str, loser: str) -> str:
        """Return a SQL predicate for whether either possible loser theme relabels the winner."""
        before, after = (
            self.turns(winner, loser, f"{loser}.{f}") for f in ("theme", "label")
        )
        return f"({before} OR {after})"
