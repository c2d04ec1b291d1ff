"""Classify paragraphs by licence family using logistic regression on sparse word n-grams."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spanloom.llm.batches import byte_view, run_start_mask, hash_slices, mix64, runs
from spanloom.llm.licence_templates import (
    CALIBRATION_FRAMES,
    HARD_NEGATIVES,
    NOTICE_FRAMES,
    OTHER_LICENCES,
    LicenceFamily,
)

UNKNOWN = "unknown"
# Minimum fraction of a template's n-grams that a paragraph must contain to confirm a prediction.
MIN_TEMPLATE_SHARE = 0.75

_LONGEST_NGRAM = 3
_EXAMPLES_PER_CLASS = 300
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 60, 0.5, 1e-5
_TEMPERATURES = np.geomspace(0.5, 4, 19)
_UNKNOWN_SHIFTS = np.linspace(-2, 2, 17)
_IS_WORD_BYTE = np.array([chr(byte).isalnum() and byte < 0x80 for byte in range(256)])

# Sparse binary feature matrix in COO format: (sorted paragraph indices, feature indices).
Features = tuple[np.ndarray, np.ndarray]


def _words(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash ASCII alphanumeric tokens after lowercasing and normalizing "licence" to "license"."""
    data, offsets = byte_view(
        pc.replace_substring(pc.ascii_lower(paragraphs), "licenc", "licens")
    )
    starts, ends, row_ids = runs(_IS_WORD_BYTE.take(data), offsets)
    return hash_slices(data, starts, ends), row_ids


def _hash_ngrams(
    words: np.ndarray, row_ids: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and paragraph index of each n-gram whose words all pass `word_mask`."""
    can_extend = np.append(word_mask[1:] & (row_ids[1:] == row_ids[:-1]), False)
    ends = np.flatnonzero(word_mask)
    ngrams = [(words[ends], row_ids[ends])]
    for _ in range(1, _LONGEST_NGRAM):
        prefix_hashes = ngrams[-1][0][can_extend[ends]]
        ends = ends[can_extend[ends]] + 1
        ngrams.append((mix64(prefix_hashes) + words[ends], row_ids[ends]))
    return tuple(map(np.concatenate, zip(*ngrams)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of `values` by `group_ids`, which must be sorted in ascending order."""
    starts = np.flatnonzero(run_start_mask(group_ids))
    sums = np.zeros((n_groups, values.shape[1]), values.dtype)
    sums[group_ids[starts]] = np.add.reduceat(values, starts)
    return sums


class LicenceModel:
    """Licence family classifier. Class 0 (UNKNOWN) covers prose and unrecognized licences.

    Features are limited to template n-grams, so surrounding prose does not dilute a notice.
    """

    def __init__(
        self,
        families: Mapping[str, LicenceFamily],
        prose: Sequence[str] = (),
        seed: int = 0,
    ):
        """Train on augmented notices generated from `families`, with `prose` as negatives."""
        self.classes = (UNKNOWN, *families)
        all_families = [
            LicenceFamily(OTHER_LICENCES, HARD_NEGATIVES),
            *families.values(),
        ]
        train_notices, held_out_notices = (
            [
                [(frame, name) for name in family.names for frame in frames]
                + [(phrase, "") for phrase in family.phrases] * len(frames)
                for family in all_families
            ]
            for frames in (NOTICE_FRAMES, CALIBRATION_FRAMES)
        )
        texts = [
            frame.replace("{}", name)
            for notices in train_notices
            for frame, name in notices
        ]
        words, row_ids = _words(pa.array(texts))
        self._known_words = pd.Index(np.unique(words))
        self._vocabulary = pd.Index(
            np.unique(_hash_ngrams(words, row_ids, np.ones(len(words), bool))[0])
        )

        templates = [(*family.names, *family.phrases) for family in families.values()]
        self._template_class = np.repeat(
            np.arange(1, len(all_families)), list(map(len, templates))
        )
        self._templates = np.zeros(
            (len(self._vocabulary), len(self._template_class)), np.float32
        )
        self._templates.T[
            self.features(pa.array([text for group in templates for text in group]))
        ] = 1

        prose = ["", *prose]
        containment = self._containment(self.features(pa.array(prose)), len(prose)).max(
            axis=1
        )
        prose = [
            text
            for text, score in zip(prose, containment)
            if score < MIN_TEMPLATE_SHARE
        ]
        rng = np.random.default_rng(seed)
        self._weights = np.zeros((len(self._vocabulary), len(all_families)), np.float32)
        self._bias = np.zeros(len(all_families), np.float32)
        self._fit(*self._examples(train_notices, prose[::2], rng))
        self._calibrate(*self._examples(held_out_notices, ["", *prose[1::2]], rng))

    def features(self, paragraphs: pa.Array) -> Features:
        words, row_ids = _words(paragraphs)
        ngrams, row_ids = _hash_ngrams(
            words, row_ids, self._known_words.get_indexer(words) >= 0
        )
        feature_ids = self._vocabulary.get_indexer(ngrams)
        flat_indices = np.sort(
            (row_ids * len(self._vocabulary) + feature_ids)[feature_ids >= 0]
        )
        return np.divmod(
            flat_indices[run_start_mask(flat_indices)], len(self._vocabulary)
        )

    def classify(
        self, paragraphs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each paragraph's predicted class, probability and best template containment."""
        features = self.features(paragraphs)
        probs = _softmax(self._logits(features, len(paragraphs)))
        labels = probs.argmax(axis=1)
        scores = np.zeros(len(paragraphs))
        known = np.flatnonzero(labels)
        containment = self._containment(
            self.features(paragraphs.take(known)), len(known)
        )
        scores[known] = (
            containment * (self._template_class == labels[known, None])
        ).max(axis=1)
        return labels, probs.max(axis=1).astype(float), scores

    def _logits(self, features: Features, n_rows: int) -> np.ndarray:
        return (
            _sum_by_group(features[0], self._weights[features[1]], n_rows) + self._bias
        )

    def _containment(self, features: Features, n_rows: int) -> np.ndarray:
        return _sum_by_group(
            features[0], self._templates[features[1]], n_rows
        ) / self._templates.sum(axis=0)

    def _examples(
        self,
        notices: list[list[tuple[str, str]]],
        prose: list[str],
        rng: np.random.Generator,
    ) -> tuple[Features, np.ndarray]:
        """Generate notices with word dropout, pad about half with prose, and add prose negatives."""
        texts = []
        for class_notices in notices:
            for i in range(_EXAMPLES_PER_CLASS):
                frame, name = class_notices[i % len(class_notices)]
                words = frame.split()
                keep_mask = rng.random(len(words)) > (0.1 if len(words) > 5 else 0)
                words = [
                    word for word, keep in zip(words, keep_mask) if keep or "{}" in word
                ]
                words = [word.replace("{}", name) for word in words]
                context = prose[rng.integers(len(prose))] if rng.random() < 0.5 else ""
                texts.append(
                    " ".join([context, *words] if i % 2 else [*words, context])
                )
        labels = np.repeat(np.arange(len(notices)), _EXAMPLES_PER_CLASS)
        prose = prose + [""] * _EXAMPLES_PER_CLASS
        return (
            self.features(pa.array(texts + prose)),
            np.r_[labels, np.zeros(len(prose), int)],
        )

    def _fit(self, features: Features, labels: np.ndarray) -> None:
        """Minimize log loss with full-batch AdaGrad, which works well for rare features."""
        feature_order = features[1].argsort(kind="stable")
        rows = features[0][feature_order]
        columns = features[1][feature_order]
        self._bias[:] = np.log(np.bincount(labels) / len(labels))
        accumulators = [
            np.full_like(self._weights, 1e-8),
            np.full_like(self._bias, 1e-8),
        ]
        for _ in range(_STEPS):
            errors = _softmax(self._logits(features, len(labels)))
            errors[np.arange(len(labels)), labels] -= 1
            grad = _sum_by_group(columns, errors[rows], len(self._weights)) / len(
                labels
            )
            grads = (grad + _WEIGHT_DECAY * self._weights, errors.mean(axis=0))
            for params, grad, sum_squares in zip(
                (self._weights, self._bias), grads, accumulators
            ):
                sum_squares += grad**2
                params -= _STEP_SIZE * grad / np.sqrt(sum_squares)

    def _calibrate(self, features: Features, labels: np.ndarray) -> None:
        """Tune the temperature and the UNKNOWN prior to minimize log loss on held-out examples."""
        logits = self._logits(features, len(labels))
        is_unknown = np.arange(len(self._bias)) == 0

        def log_loss(temperature: float, shift: float) -> float:
            probs = _softmax(logits / temperature + shift * is_unknown)
            return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

        temperature = min(_TEMPERATURES, key=lambda value: log_loss(value, 0))
        shift = min(_UNKNOWN_SHIFTS, key=lambda value: log_loss(temperature, value))
        self._weights /= temperature
        self._bias[:] = self._bias / temperature + shift * is_unknown
