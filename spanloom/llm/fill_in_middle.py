"""Fill-in-the-middle (FIM) samples (Bavarian et al., 2022): move a text's middle span to its end.

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the unchanged text

Each batch is processed with Arrow compute functions. Texts are split into lists of units (tokens,
characters or lines), which are flattened along with their parent row indices. A unit's position in
its text assigns it to the prefix, middle or suffix. The units of each segment are then selected,
regrouped by row and concatenated. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from spanloom.llm.batches import apply_to_rows, lengths_to_offsets
from spanloom.llm.corpus import ID, TEXT, to_valid_text, with_struct_fields

# Regexes over UTF-8 bytes that match one unit. Texts are split only at unit boundaries.
_CODE_POINT = rb"[^\x80-\xBF][\x80-\xBF]*"
UNIT_PATTERNS = {
    "token": rb"[A-Za-z]+|" + _CODE_POINT,
    "char": _CODE_POINT,
    "line": rb"[^\n]+\n?|\n",
}

# Safe as a delimiter because this byte never occurs in valid UTF-8.
_UNIT_END = b"\xff"
_SAMPLE_SCHEMA = "form string, n_units bigint, prefix_chars bigint, middle_chars bigint, sample string"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: transform `rate_pct` percent of texts, and `spm_pct` percent of those as spm."""

    unit: str = "token"
    rate_pct: int = 90
    spm_pct: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"The unit must be one of {', '.join(UNIT_PATTERNS)}")
        nested = any(
            sentinel in other for sentinel, other in permutations(self.marks, 2)
        )
        overlapping = any(
            other.startswith(sentinel[offset:])
            for sentinel, other in product(self.marks, repeat=2)
            for offset in range(1, len(sentinel))
        )
        if nested or overlapping:
            raise ValueError("Marks that can overlap would make samples ambiguous")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each text into a list of units as bytes, with one trailing empty unit."""
    delimited = pc.replace_substring_regex(
        texts.cast(pa.binary()), UNIT_PATTERNS[unit], rb"\0" + _UNIT_END
    )
    return pc.split_pattern(delimited, _UNIT_END)


def split_prefix_middle_suffix(
    units: pa.ListArray, start: np.ndarray, stop: np.ndarray
) -> list[pa.Array]:
    """Concatenate each list's `[:start]`, `[start:stop]` and `[stop:]` units into three strings."""
    flat_units = pc.list_flatten(units)
    row_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        pa.array(np.arange(len(flat_units))), pc.take(units.offsets, row_indices)
    )
    past_prefix, past_middle = (
        pc.greater_equal(positions, pc.take(split, row_indices))
        for split in (start, stop)
    )
    segment_ids = pc.add(past_prefix.cast(pa.int8()), past_middle.cast(pa.int8()))

    def concat_segment(segment_id: int, sizes: np.ndarray) -> pa.Array:
        segment_units = pc.filter(
            flat_units, pc.equal(segment_ids, pa.scalar(segment_id, pa.int8()))
        )
        lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), segment_units
        )
        return pc.binary_join(lists, b"").cast(pa.string())

    suffix_sizes = pc.list_value_length(units).to_numpy() - stop
    return [
        concat_segment(segment_id, sizes)
        for segment_id, sizes in enumerate((start, stop - start, suffix_sizes))
    ]


def _build_samples(
    infilling: InfillingConfig, texts: pa.Array, forms: pa.Array, *draws: pa.Array
) -> pa.Array:
    units = split_units(texts, infilling.unit)
    n_boundaries = pc.list_value_length(units).to_numpy().astype(np.int64)
    start, stop = np.sort([draw.to_numpy() % n_boundaries for draw in draws], axis=0)
    prefix, middle, suffix = split_prefix_middle_suffix(units, start, stop)

    is_plain = pc.equal(forms, "plain")
    is_spm = pc.equal(forms, "spm")
    marked_prefix = pc.binary_join_element_wise(infilling.prefix_mark, prefix, "")
    marked_suffix = pc.binary_join_element_wise(infilling.suffix_mark, suffix, "")
    first = pc.if_else(is_spm, marked_suffix, marked_prefix)
    second = pc.if_else(is_spm, marked_prefix, marked_suffix)
    fim_texts = pc.binary_join_element_wise(
        first, second, infilling.middle_mark, middle, ""
    )
    columns = {
        "form": forms,
        "n_units": n_boundaries - 1,
        "prefix_chars": pc.if_else(
            is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
        ),
        "middle_chars": pc.if_else(
            is_plain, None, pc.utf8_length(middle).cast(pa.int64())
        ),
        "sample": pc.if_else(is_plain, texts, fim_texts),
    }
    return pa.record_batch(columns).to_struct_array()


def fill_in_middle(
    docs: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Add the FIM columns `sample`, `form`, `n_units`, `prefix_chars` and `middle_chars`.

    The two split points and the form are derived from the SHA-256 of `<seed>:<id>`, so they are
    deterministic across partitioning and retries, and duplicate rows get the same sample. Equal
    split points give an empty middle. A text that is empty or contains a sentinel token stays
    plain, and plain samples have null `prefix_chars` and `middle_chars`.

    Null texts and ids are treated as empty strings. Long texts get no special handling. The five
    columns overwrite existing columns of the same name, and all others pass through. Empty input
    gives empty output.
    """
    text = to_valid_text(text_col)
    digest = sha2(concat(lit(f"{infilling.seed}:"), to_valid_text(id_col)), 256)
    draws = [
        conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)
    ]
    is_plain = (text == "") | (draws[2] % 100 >= infilling.rate_pct)
    for sentinel in infilling.marks:
        is_plain |= text.contains(sentinel)
    is_spm = draws[3] % 100 < infilling.spm_pct
    form = when(is_plain, "plain").when(is_spm, "spm").otherwise("psm")
    samples = apply_to_rows(
        partial(_build_samples, infilling), [text, form, *draws[:2]], _SAMPLE_SCHEMA
    )
    return with_struct_fields(docs, samples)


def restore_text(
    sample: Column, form: Column, infilling: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the exact original text from a sample and its form."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(sample, closing, 1), opening, -1)

    prefix_mark, suffix_mark, middle_mark = infilling.marks
    middle = substring_index(sample, middle_mark, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix_mark, suffix_mark),
                middle,
                extract_between(suffix_mark, middle_mark),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix_mark, middle_mark),
                middle,
                extract_between(suffix_mark, prefix_mark),
            ),
        )
        .otherwise(sample)
    )
