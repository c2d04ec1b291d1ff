"""Toxicity scoring by fuzzy lexicon matching, with each match weighted by its context.

`FuzzyMatcher` finds lexicon terms, including misspellings. A window around each match determines
whether it is addressed to the reader, only mentioned, or quoted, and the match is weighted
accordingly. The score is a logistic function of how far the weighted counts exceed those expected
in non-toxic text of the same length. Scoring takes one pass without a shuffle; see
`toxicity_training` for model training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanloom.llm.batches import apply_to_chunks
from spanloom.llm.corpus import TEXT, to_valid_text, with_struct_fields
from spanloom.llm.lexicon import (
    WORD_SEPARATOR,
    STEM_WILDCARD,
    FuzzyMatcher,
    WordBatch,
    folding_table,
)
from spanloom.runtime.sizing import repartition_for_compute

# Common English insults: the default seed lexicon, with or without labelled data.
INSULTS = tuple(
    "asshole bastard bitch clown cretin dimwit disgusting dumbass halfwit idiot imbecile jackass "
    "jerk loser lowlife moron pathetic scum scumbag stupid trash vermin worthless".split()
)
# Words indicating that a nearby term is directed at the reader.
ADDRESS_CUES = ("you", "your", "youre", "yourself")
# Words indicating that a nearby term is being reported or discussed.
MENTION_CUES = tuple(
    "called calling insult quote quoted said says slur term word words wrote".split()
)
QUOTATION_MARKS = "\"'«»‘’‚“”„"

# Weight of a match in each context.
CONTEXT_WEIGHTS = {"plain": 1.0, "addressed": 2.0, "mentioned": 0.2, "quoted": 0.1}
MAX_EDITS = 2
CUE_WINDOW_WORDS = 4
QUOTE_WINDOW_CHARS = 200

_CHUNK_BYTES = 1 << 20
_RESULT_SCHEMA = (
    "score double, n_words bigint, "
    "hits array<struct<start bigint, end bigint, term string, edits int, context string>>"
)


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term: 0 for short terms, to avoid false positives."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return (
        int(length >= 7)
        if term.endswith(STEM_WILDCARD)
        else (length >= 5) + (length >= 9)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def excess_count_score(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Score how far counts exceed `expected`; square roots stop a repeated word from dominating."""
    return np.maximum(np.sqrt(counts) - np.sqrt(expected), 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase terms, with weights and match rates per non-toxic word by term and edit distance."""

    terms: tuple[str, ...]
    weights: np.ndarray
    chance_rates: np.ndarray
    bias: float

    @classmethod
    def from_lexicon(cls, terms: Sequence[str] = INSULTS) -> "ToxicityModel":
        """Build a default model where one exact or fuzzy match is toxic unless mentioned or quoted."""
        terms = tuple(dict.fromkeys(term.lower() for term in terms))
        weights = np.tile([7.0, 5.5, 5.0], (len(terms), 1))
        return cls(terms, weights, np.zeros_like(weights), bias=-4.6)


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel, max_edits: int, folding: np.ndarray):
        self._model = model
        self._folding = folding
        cues = [*ADDRESS_CUES, *MENTION_CUES]
        edit_limits = [min(max_edit_distance(term), max_edits) for term in model.terms]
        self._matcher = FuzzyMatcher(
            [*model.terms, *cues], edit_limits + [0] * len(cues)
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        words = WordBatch(texts, self._folding)
        matches, term_ids, edits = self._matcher.match(words)
        is_hit = term_ids < len(model.terms)
        is_mention = term_ids >= len(model.terms + ADDRESS_CUES)
        hits = matches[is_hit]
        term_ids = term_ids[is_hit]
        edits = edits[is_hit]
        addressed = _has_nearby_cue(words, hits, matches[~is_hit & ~is_mention])
        mentioned = _has_nearby_cue(words, hits, matches[is_mention])
        contexts = np.select(
            [_is_quoted(words, hits), addressed, mentioned],
            [
                list(CONTEXT_WEIGHTS).index(name)
                for name in ("quoted", "addressed", "mentioned")
            ],
        )

        hit_rows = words.texts[hits]
        n_words = np.bincount(words.texts, minlength=len(texts))
        group_ids = hit_rows * model.weights.size + term_ids * (MAX_EDITS + 1) + edits
        _, first_hits, group_ids = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        counts = np.bincount(
            group_ids, np.array(list(CONTEXT_WEIGHTS.values()))[contexts]
        )
        rows = hit_rows[first_hits]
        feature_index = (term_ids[first_hits], edits[first_hits])
        contributions = model.weights[feature_index] * excess_count_score(
            counts, model.chance_rates[feature_index] * n_words[rows]
        )
        logits = model.bias + np.bincount(rows, contributions, len(texts))

        hit_fields = {
            "start": words.starts[hits] - words.text_offsets[hit_rows],
            "end": words.ends[hits] - words.text_offsets[hit_rows],
            "term": pa.array(model.terms, pa.string()).take(term_ids),
            "edits": edits,
            "context": pa.array(list(CONTEXT_WEIGHTS)).take(contexts),
        }
        hit_offsets = np.searchsorted(hit_rows, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        hit_lists = pa.ListArray.from_arrays(
            hit_offsets, pa.record_batch(hit_fields).to_struct_array()
        )
        results = {"score": sigmoid(logits), "n_words": n_words, "hits": hit_lists}
        return pa.record_batch(results).to_struct_array()


def _has_nearby_cue(words: WordBatch, hits: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Return a mask of hits with a cue word within `CUE_WINDOW_WORDS` in the same text."""
    hits, cues = (
        indices + CUE_WINDOW_WORDS * words.texts[indices] for indices in (hits, cues)
    )
    first_cue = np.searchsorted(cues, hits - CUE_WINDOW_WORDS)
    return first_cue < np.searchsorted(cues, hits + CUE_WINDOW_WORDS, "right")


def _is_quoted(words: WordBatch, hits: np.ndarray) -> np.ndarray:
    """Return a mask of hits between opening and closing quotes, both within `QUOTE_WINDOW_CHARS`."""
    quote_offsets = np.flatnonzero(
        np.isin(words.points, list(map(ord, QUOTATION_MARKS)), kind="sort")
    )
    word_before, word_after = (
        (words.folded.take(quote_offsets + shift, mode="clip") != WORD_SEPARATOR)
        & ~np.isin(quote_offsets + max(shift, 0), words.text_offsets)
        for shift in (-1, 1)
    )
    is_apostrophe = word_before & word_after
    quote_offsets = np.r_[-1, quote_offsets[~is_apostrophe], len(words.points)]
    is_opening = np.r_[False, word_after[~is_apostrophe], True]

    starts = words.starts[hits]
    hit_rows = words.texts[hits]
    next_quote = np.searchsorted(quote_offsets, starts)
    window_starts = np.maximum(
        words.text_offsets[hit_rows], starts - QUOTE_WINDOW_CHARS
    )
    window_ends = np.minimum(
        words.text_offsets[hit_rows + 1], words.ends[hits] + QUOTE_WINDOW_CHARS
    )
    has_opening_quote = is_opening[next_quote - 1] & (
        quote_offsets[next_quote - 1] >= window_starts
    )
    return (
        has_opening_quote
        & ~is_opening[next_quote]
        & (quote_offsets[next_quote] < window_ends)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = TEXT,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Add `score` (0 to 1), `n_words` and `hits` (with offsets in code points).

    The score depends only on the text, so duplicate rows get the same score. Null or empty text has
    no hits and gets the model's minimum score. The three columns overwrite existing columns of the
    same name, and all others pass through.
    """
    scorer = _ToxicityScorer(model, max_edits, folding_table())
    return with_struct_fields(
        repartition_for_compute(docs),
        apply_to_chunks(scorer, to_valid_text(text_col), _RESULT_SCHEMA),
    )
