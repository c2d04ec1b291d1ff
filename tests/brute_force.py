"""The span rules in the plainest Python, to check the distributed plans against."""

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import regex


class Span(NamedTuple):
    span_id: int
    key: object
    theme: str
    text: str
    start: int
    end: int


SPAN_SCHEMA = (
    "span_id bigint, comment_unique_key bigint, theme string, theme_text string, "
    "theme_start_char int, theme_end_char int"
)


def tokenise(text: str) -> list[tuple[str, int, int]]:
    found = regex.finditer(r"[\p{L}\p{N}_]+|.", text, regex.DOTALL)
    return [(match[0], *match.span()) for match in found if not match[0].isspace()]


def find_word_spans(
    text: str, weights: dict, thresholds: dict, widest: int = 3
) -> Iterator[tuple]:
    """Yield (theme, text, start, end, start token, end token, score) in model order."""
    found = tokenise(text)
    for theme, threshold in thresholds.items():
        for first in range(len(found)):
            for stop in range(first + 1, min(first + widest, len(found)) + 1):
                run = found[first:stop]
                score = sum(
                    weights.get(t.lower(), {}).get(theme, 0) for t, *_ in run
                ) / len(run)
                if score >= threshold:
                    start, end = run[0][1], run[-1][2]
                    yield theme, text[start:end], start, end, first, stop, score


def _normalise_text(text: str) -> str:
    return "".join(char for char in text if char not in string.punctuation).lower()


def squared_cosine(a: str, b: str) -> Fraction:
    x, y = (
        Counter(regex.findall(r"[\p{L}\p{N}]{2,}", _normalise_text(text)))
        for text in (a, b)
    )
    norms = math.prod(sum(n * n for n in counts.values()) for counts in (x, y))
    return Fraction(sum(n * y[term] for term, n in x.items()) ** 2, norms or 1)


def overlap(a: Span, b: Span, cutoff_pct: int = 70) -> bool:
    return (
        a.key == b.key
        and min(a.end - b.start, b.end - a.start) >= 0
        and not set(_normalise_text(a.text).split()).isdisjoint(
            _normalise_text(b.text).split()
        )
        and squared_cosine(a.text, b.text) > Fraction(cutoff_pct, 100) ** 2
    )


def strength(span: Span) -> tuple[int, int]:
    return len(span.text), -span.span_id


def duels(spans: list[Span], cutoff_pct: int = 70) -> list[list[Span]]:
    """List [winner, loser] of every overlapping pair, in visiting order."""
    pairs = (
        pair for pair in combinations(sorted(spans), 2) if overlap(*pair, cutoff_pct)
    )
    return [sorted(pair, key=strength, reverse=True) for pair in pairs]


def resolve_overlaps(
    spans: list[Span],
    within: bool = True,
    label_of: Callable[[str], str] | None = None,
    match: str = "text",
) -> list[tuple[int, str, int]]:
    """Return (span_id, final theme, relevant)."""
    fought = duels(spans)
    lost = {loser for winner, loser in fought if within and winner.theme == loser.theme}
    theme = {span: span.theme for span in spans}
    for winner, loser in fought if label_of else []:
        if theme[winner] != theme[loser]:
            lost.add(loser)
            accepted = {winner.text, loser.text} if match == "text" else {theme[loser]}
            theme.update(
                {winner: label for label in accepted & {label_of(winner.text)}}
            )
    return [(span.span_id, theme[span], int(span not in lost)) for span in spans]
