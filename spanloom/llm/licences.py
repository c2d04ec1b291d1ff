"""Licence detection: classify each paragraph and confirm predictions against licence templates.

The model is small and pre-trained (see `licence_model`), so the scan is a single pass with no
shuffle. Paragraphs end at a blank line or at a line break that follows the end of a sentence, which
keeps line-wrapped notices intact. A paragraph that matches a licence family is reclassified with
negations removed, and then segment by segment in case it lists multiple licences.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, split, xxhash64

from spanloom.llm.batches import (
    apply_to_chunks,
    byte_view,
    run_start_mask,
    from_bytes,
    lengths_to_offsets,
)
from spanloom.llm.corpus import TEXT, to_valid_text
from spanloom.llm.licence_model import MIN_TEMPLATE_SHARE, UNKNOWN, LicenceModel
from spanloom.llm.licence_templates import (
    BARE_IDENTIFIER_PATTERN,
    LICENCE_SEPARATOR_PATTERN,
    NEGATION_PATTERN,
    FAMILIES,
    LicenceFamily,
)
from spanloom.runtime.sizing import repartition_for_compute

MAX_PROSE_EXAMPLES = 4_000
# "All rights reserved" often precedes an open licence, which should take precedence.
LOWEST_PRIORITY_FAMILY = "proprietary"

_PARAGRAPH_END = r"(?<=[.!?\n])\r?\n"
_NOTICES_SCHEMA = (
    "array<struct<start bigint, end bigint, family string, probability double, "
    "template_share double, confirmed boolean>>"
)


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_examples: int = MAX_PROSE_EXAMPLES,
    text_col: str = TEXT,
) -> LicenceModel:
    """Train on the templates, using up to `max_examples` whole paragraphs as the unknown class.

    Paragraphs are deduplicated and sampled by hash, so the model does not depend on partitioning
    or row order. Null texts are treated as empty.
    """
    text = to_valid_text(text_col)
    sample_modulus = docs.count() // (2 * max_examples) + 1
    sampled = docs.filter(pmod(xxhash64(text), lit(sample_modulus)) == 0)
    paragraphs = sampled.select(
        explode(split(text, _PARAGRAPH_END)).alias("text")
    ).distinct()
    examples = paragraphs.orderBy(xxhash64("text", lit(1)), "text").limit(max_examples)
    return LicenceModel(families, [row.text for row in examples.collect()])


def _split_paragraphs(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts losslessly; return the paragraphs and each text's first paragraph index."""
    data, offsets = byte_view(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    last_char_idx = newlines - 1 - (data.take(newlines - 1, mode="clip") == ord("\r"))
    ends = newlines[np.isin(data.take(last_char_idx, mode="clip"), list(b".!?\n"))] + 1
    boundaries = np.union1d(ends, offsets)
    return from_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _predict_families(model: LicenceModel, paragraphs: pa.Array) -> list[np.ndarray]:
    """Return the paragraph index, class, probability and template share of each detected family."""
    classes, probs, _ = model.classify(paragraphs)
    candidates = np.flatnonzero(classes)
    without_negations = pc.replace_substring_regex(
        paragraphs.take(candidates), NEGATION_PATTERN, " "
    )
    paragraph_preds = candidates, *model.classify(without_negations)

    is_notice = paragraph_preds[-1] >= MIN_TEMPLATE_SHARE
    notices = without_negations.filter(is_notice)
    expanded = pc.replace_substring_regex(
        notices, BARE_IDENTIFIER_PATTERN, r"\1 License"
    )
    segments = pc.split_pattern_regex(expanded, LICENCE_SEPARATOR_PATTERN)
    segment_preds = np.repeat(
        candidates[is_notice], segments.value_lengths()
    ), *model.classify(segments.flatten())
    predictions = (
        (candidates, classes[candidates], probs[candidates], np.zeros(len(candidates))),
        [column[paragraph_preds[1] > 0] for column in paragraph_preds],
        [column[segment_preds[-1] >= MIN_TEMPLATE_SHARE] for column in segment_preds],
    )
    paragraph_idx, classes, probs, shares = map(np.concatenate, zip(*predictions))
    order = np.lexsort((-probs, -shares, classes, paragraph_idx))
    best = order[run_start_mask(paragraph_idx[order]) | run_start_mask(classes[order])]
    return [column[best] for column in (paragraph_idx, classes, probs, shares)]


def _detect_notices(model: LicenceModel, texts: pa.Array) -> pa.ListArray:
    paragraphs, first_paragraph_idx = _split_paragraphs(texts)
    paragraph_idx, classes, probs, shares = _predict_families(model, paragraphs)
    list_offsets = np.searchsorted(paragraph_idx, first_paragraph_idx)
    char_offsets = lengths_to_offsets(pc.utf8_length(paragraphs).to_numpy())
    text_starts = np.repeat(
        char_offsets[first_paragraph_idx[:-1]], np.diff(list_offsets)
    )
    notices = {
        "start": char_offsets[paragraph_idx] - text_starts,
        "end": char_offsets[paragraph_idx + 1] - text_starts,
        "family": pa.array(model.classes).take(classes),
        "probability": probs,
        "template_share": shares,
        "confirmed": shares >= MIN_TEMPLATE_SHARE,
    }
    notices = pa.record_batch(notices).to_struct_array()
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), notices)


def scan_licences(
    docs: DataFrame, model: LicenceModel, text_col: str = TEXT
) -> DataFrame:
    """Add `notices`, `licences` and `licence` columns.

    `notices` has one entry per paragraph and predicted family, with code-point offsets, the
    probability and whether a template `confirmed` it. `licences` lists the confirmed families
    alphabetically. `licence` is the highest-scoring one, where the k-th confirmed notice adds
    probability / k to its family's score, because a text states its own licence before it
    mentions others. Ties are broken alphabetically.

    `licence` is "unknown" if no family is confirmed, including for null or empty text. Texts are
    not truncated and duplicate rows are each scanned. Existing columns with these names are
    overwritten; all others are preserved.
    """
    notices = apply_to_chunks(
        lambda texts: _detect_notices(model, texts),
        to_valid_text(text_col),
        _NOTICES_SCHEMA,
    )
    confirmed = "filter(notices, n -> n.confirmed)"
    weighted_probs = f"transform({confirmed}, (n, k) -> if(n.family = name, n.probability / (k + 1), 0))"
    score = f"aggregate({weighted_probs}, 0D, (a, b) -> a + b)"
    sort_keys = f"transform(licences, name -> struct(name = '{LOWEST_PRIORITY_FAMILY}', -{score}, name))"
    return (
        repartition_for_compute(docs)
        .withColumn("notices", notices)
        .withColumn("licences", expr(f"array_sort(array_distinct({confirmed}.family))"))
        .withColumn("licence", expr(f"nvl(array_min({sort_keys}).name, '{UNKNOWN}')"))
    )
