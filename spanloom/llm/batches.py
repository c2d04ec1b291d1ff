"""Array helpers for processing Arrow batches in Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from spanloom.functions.evaluation import evaluate_once

# Approximate amount of text a task processes at a time, regardless of the input batch size.
CHUNK_BYTES = 2 << 20
# A batch includes the row that exceeds this limit, so leave headroom to fit in a 4 MiB buffer.
BATCH_BYTES = 23 << 17


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a session-wide size limit on Arrow batches sent to Python, unless one is already set.

    By default a batch holds up to 64 MB. Its buffers are allocated off-heap and duplicated in the
    Python worker, and a long-lived executor does not release all of that memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to start offsets, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and item index of each maximal run of True, split at item `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    item_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return starts, ends, item_indices


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = strings.buffers()
    count = strings.offset + len(strings) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, count)[
        strings.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap bytes and their offsets as a binary array."""
    if offsets[-1] >= 1 << 31:
        raise ValueError(
            "A single value of 2 GiB or more does not fit into a Spark row"
        )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.Array, boundaries: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between consecutive `boundaries` into one value per group."""
    data, offsets = byte_view(values)
    return from_bytes(data, offsets[boundaries])


def iter_chunk_slices(
    strings: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices covering at most `max_bytes` each; an oversized value gets its own slice."""
    _, offsets = byte_view(strings)
    start = 0
    while start < len(strings):
        stop_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        stop = max(int(stop_within_limit), start + 1)
        yield slice(start, stop)
        start = stop


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(combined, *keys)[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def group_starts(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the first row index of each run of equal `keys`; nulls compare equal."""
    key_codes = (
        batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys
    )
    return np.flatnonzero(
        np.logical_or.reduce([run_start_mask(codes) for codes in key_codes])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit words with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty slice of `data`, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_words(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix64(
            mix64(words[positions] << excess_bits) + remaining_bytes.view(np.uint64)
        )

    hashes = hash_words(starts, ends - starts)
    long_indices = np.flatnonzero(ends - starts > 8)
    tail_word_counts = (ends[long_indices] - starts[long_indices] - 1) >> 3
    positions = np.repeat(starts[long_indices], tail_word_counts) + 8 * concat_ranges(
        1, tail_word_counts
    )
    tail_hashes = hash_words(
        positions, np.repeat(ends[long_indices], tail_word_counts) - positions
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_word_counts)[:-1]
    )
    return hashes


def apply_to_chunks(
    function: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply `function` to size-limited chunks of non-null `values`. Use as a top-level column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (function(batch[chunk]) for chunk in iter_chunk_slices(batch))

    return evaluate_once(arrow_udf(process_batches, result_type)(values))


def apply_to_rows(
    function: Callable[..., pa.Array], columns: Sequence[Column], result_type: str
) -> Column:
    """Like `apply_to_chunks`, but for multiple columns, chunked by the byte size of the first."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[0]):
                yield function(*(column[chunk] for column in batch))

    return evaluate_once(arrow_udf(process_batches, result_type)(*columns))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `column`, using `iter_chunk_slices`."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch[column])
    )


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, end and item index of each word delimited by ASCII whitespace."""
    return runs((data != 0x20) & (data - np.uint8(0x09) > 0x04), offsets)
