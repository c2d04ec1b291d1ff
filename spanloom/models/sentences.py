"""A minimal pure-Python span model that serves as a template for custom models."""

import json
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

from spanloom.models.plugins import Span

WEIGHTS_FILE = "weights.json"

_TOKEN = re.compile(r"\w+|\S")
_SENTENCE_END = re.compile(r"[.!?]")

# Every model in a task processes the same batches, so recent sentence splits are cached.
_MAX_CACHED_TEXTS = 20_000
_sentence_cache: dict[tuple[str, ...], list] = {}


def _split(
    texts: list[str],
) -> Iterator[tuple[int, tuple[str, ...], tuple[int, int, int, int]]]:
    """Yield each sentence's text index, lowercase tokens, and character and token offsets."""
    for text_idx, text in enumerate(texts):
        char_offset = token_offset = 0
        for sentence in _SENTENCE_END.split(text):
            tokens = _TOKEN.findall(sentence)
            if tokens:
                start = char_offset + len(sentence) - len(sentence.lstrip())
                end = char_offset + len(sentence.rstrip())
                offsets = start, end, token_offset, token_offset + len(tokens)
                yield text_idx, tuple(map(str.lower, tokens)), offsets
            char_offset += len(sentence) + 1
            token_offset += len(tokens) + 1


def _split_sentences(texts: list[str]) -> list:
    batch = tuple(texts)
    if (sentences := _sentence_cache.get(batch)) is None:
        if len(_sentence_cache) * len(batch) > _MAX_CACHED_TEXTS:
            _sentence_cache.clear()
        sentences = _sentence_cache[batch] = list(_split(texts))
    return sentences


class SentenceModel:
    """Emits a span for each sentence with a vocabulary word, scored by its highest word weight."""

    def __init__(self, weights: Mapping[str, float]):
        self._weights = weights
        self._words = set(weights)

    @classmethod
    def load(cls, model_dir: Path) -> "SentenceModel":
        """Load the model from a JSON object mapping lowercase words to weights."""
        return cls(json.loads((model_dir / WEIGHTS_FILE).read_text(encoding="utf-8")))

    def __call__(self, texts: list[str]) -> list[list[Span]]:
        spans_by_text = [[] for _ in texts]
        vocabulary = self._words
        for text_idx, words, offsets in _split_sentences(texts):
            if not vocabulary.isdisjoint(words):
                score = max(map(self._weights.get, vocabulary.intersection(words)))
                spans_by_text[text_idx].append(Span(*offsets, score))
        return spans_by_text
