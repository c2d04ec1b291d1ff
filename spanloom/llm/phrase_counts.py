"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into shards that are scanned cyclically, one per step. Single words are
counted from the first step. A longer phrase becomes active as soon as both of its longest subphrases
reach the threshold, even while they are still being counted, so one scan counts phrases of all
lengths. Each counter is active for exactly one cycle, and scanning stops when all have finished.

Candidates are never materialised. Each scan derives a phrase's start step from the frequency filter,
a bounded hash table that stores the step from which a phrase is known to be frequent. Slots are
write-once. Slot collisions can start a counter early or unnecessarily, which adds work but does not
affect the counts. Counters are keyed by 64-bit hash and packed by hash range.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, xxhash64

from spanloom.llm.batches import (
    split_batches_by_bytes,
    byte_view,
    run_start_mask,
    from_bytes,
    hash_slices,
    mix64,
    lengths_to_offsets,
    runs,
)
from spanloom.runtime.scratch import LoopState, scratch_path, stage
from spanloom.runtime.session import shuffle_partitions
from spanloom.runtime.sizing import repartition_for_compute

# Both sets separate words. Phrase delimiters also end a segment, and phrases never span segments.
SPACES = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

MAX_FILTER_SLOTS = 1 << 26
_BYTES_PER_FILTER_SLOT = 64
_BYTES_PER_RANGE = 8 << 20
# Approximate maximum number of occurrences a task buffers before flushing partial counts.
_CHUNK_SIZE = 4_000_000
_UNSET_SLOT = 255

_LETTER, _SPACE, _BREAK = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[list(SPACES)], _BYTE_KINDS[list(PHRASE_DELIMITERS)] = _SPACE, _BREAK

_COUNTER_SCHEMA = (
    "range bigint, length bigint, since bigint, hashes binary, counts binary"
)


class _WordBatch:
    """A batch tokenised into lowercase words, each hashed together with its row's `seed`."""

    def __init__(self, batch: pa.RecordBatch):
        self._data, offsets = byte_view(pc.ascii_lower(batch["text"]))
        self._kinds = _BYTE_KINDS[self._data]
        self._starts, self._ends, self.rows = runs(self._kinds == _LETTER, offsets)
        seeds = batch["seed"].to_numpy().view(np.uint64)
        self._hashes = mix64(
            hash_slices(self._data, self._starts, self._ends) + seeds[self.rows]
        )
        self._opens_piece = np.append(run_start_mask(self.rows), True)
        delimiter_idx = np.flatnonzero(self._kinds == _BREAK)
        self._opens_piece[np.searchsorted(self._starts, delimiter_idx)] = True

    def spellings(self) -> pa.Array:
        word_bytes = self._data[self._kinds == _LETTER]
        return from_bytes(
            word_bytes, lengths_to_offsets(self._ends - self._starts)
        ).cast(pa.string())

    def phrases(self, freq_filter: np.ndarray, max_words: int) -> Iterator[tuple]:
        """Yield (length, first word indices, hashes, start steps) for activated phrases by length."""
        starts = np.arange(len(self.rows))
        hashes = self._hashes
        start_steps = np.zeros(len(starts), np.uint8)
        yield 1, starts, hashes, start_steps
        for length in range(2, max_words + 1):
            frequent_since = np.maximum(
                start_steps, freq_filter[_hashes_to_slots(hashes, len(freq_filter))]
            )
            start_steps = np.maximum(frequent_since[:-1], frequent_since[1:])
            is_adjacent = (np.diff(starts) == 1) & ~self._opens_piece[starts[1:]]
            candidates = np.flatnonzero(is_adjacent & (start_steps != _UNSET_SLOT))
            starts = starts[candidates]
            start_steps = start_steps[candidates]
            hashes = mix64(
                mix64(hashes[candidates]) + self._hashes[starts + length - 1]
            )
            yield length, starts, hashes, start_steps


def _hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialise 64-bit values by byte plane so that their high bytes compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_byte_planes(buffers: Iterable[bytes]) -> np.ndarray:
    planes = np.hstack(
        [np.frombuffer(buffer, np.uint8).reshape(8, -1) for buffer in buffers]
    )
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


@dataclass(frozen=True)
class _CountingPass:
    """The scan and aggregation stages that run in each counting step."""

    min_count: int
    max_words: int
    n_shards: int
    n_ranges: int

    def scan(self, shard: DataFrame, freq_filter: Broadcast, step: int) -> DataFrame:
        """Count the phrases that are active in this step, pre-aggregating within each task."""

        def count_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hash_buffers, n_buffered = defaultdict(list), 0
            for batch in split_batches_by_bytes(batches, "text"):
                for length, _, hashes, start_steps in _WordBatch(batch).phrases(
                    freq_filter.value, self.max_words
                ):
                    for start_step in range(max(step - self.n_shards + 1, 0), step + 1):
                        hash_buffers[length, start_step].append(
                            active := hashes[start_steps == start_step]
                        )
                        n_buffered += len(active)
                if n_buffered >= _CHUNK_SIZE:
                    yield from self._counters(hash_buffers)
                    n_buffered = 0
            yield from self._counters(hash_buffers)

        return shard.select("seed", "text").mapInArrow(count_phrases, _COUNTER_SCHEMA)

    def _counters(
        self, hash_buffers: dict[tuple[int, int], list]
    ) -> Iterator[pa.RecordBatch]:
        """Flush `hash_buffers` as one row of counts per length, start step and hash range."""
        while hash_buffers:
            (length, start_step), hashes = hash_buffers.popitem()
            hashes, counts = np.unique(np.concatenate(hashes), return_counts=True)
            ranges = ((hashes >> 32) * self.n_ranges >> 32).view(np.int64)
            range_starts = np.flatnonzero(run_start_mask(ranges))
            if len(range_starts):
                yield pa.record_batch(
                    {
                        "range": ranges[range_starts],
                        "length": np.full(len(range_starts), length),
                        "since": np.full(len(range_starts), start_step),
                        "hashes": [
                            *map(_pack_byte_planes, np.split(hashes, range_starts[1:]))
                        ],
                        "counts": [
                            *map(_pack_byte_planes, np.split(counts, range_starts[1:]))
                        ],
                    }
                )

    def add_up(self, counters: DataFrame, step: int) -> DataFrame:
        """Merge counters and list the `frequent` ones. Prune the rest once their cycle completes."""

        def merge_counts(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
            hashes, counts = (
                _unpack_byte_planes(partials[name].to_pylist())
                for name in ("hashes", "counts")
            )
            order = hashes.argsort(kind="stable")
            run_starts = np.flatnonzero(run_start_mask(hashes[order]))
            hashes = hashes[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
            is_frequent = counts >= self.min_count
            retained = (
                is_frequent
                if step >= key[-1].as_py() + self.n_shards - 1
                else slice(None)
            )
            frequent = {"hash": hashes[is_frequent], "count": counts[is_frequent]}
            frequent = pa.record_batch(
                {name: column.view(np.int64) for name, column in frequent.items()}
            )
            row = {
                name: partials[name][:1] for name in ("range", "length", "since")
            } | {
                "hashes": [_pack_byte_planes(hashes[retained])],
                "counts": [_pack_byte_planes(counts[retained])],
                "frequent": pa.ListArray.from_arrays(
                    [0, len(frequent)], frequent.to_struct_array()
                ),
            }
            return pa.table(row)[: len(hashes[retained])]

        schema = f"{_COUNTER_SCHEMA}, frequent array<struct<hash bigint, count bigint>>"
        return counters.groupBy("range", "length", "since").applyInArrow(
            merge_counts, schema
        )


def _mark_frequent_phrases(
    freq_filter: np.ndarray, counters: DataFrame, start_step: int
) -> bool:
    """Write `start_step` to the unset slots of frequent phrases and return whether any changed.

    Spark first aggregates the slots into a bitset, so the driver gets at most one row per 64 slots.
    """
    slots = counters.select(inline("frequent")).selectExpr(
        f"hash & {len(freq_filter) - 1} AS cell"
    )
    bitset_words = slots.groupBy(expr("cell div 64 AS word"))
    bitset_words = bitset_words.agg(
        expr("bit_or(shiftleft(1L, int(cell % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(len(freq_filter) // 64, "<i8")
    bitset[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    is_new = np.unpackbits(bitset.view(np.uint8), bitorder="little").view(bool)
    is_new &= freq_filter == _UNSET_SLOT
    freq_filter[is_new] = start_step
    return bool(is_new.any())


def _extract_marked_phrases(
    texts: DataFrame, freq_filter: Broadcast, max_words: int
) -> DataFrame:
    """Return the `group`, `hash` and text of each phrase that passes the frequency filter.

    Each group also gets an empty phrase whose `n_words` is the group's total word count.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_hashes = np.empty(0, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            words, new_hashes = _WordBatch(batch), []
            word_strings, n_words = words.spellings(), np.bincount(
                words.rows, minlength=len(batch)
            )
            empty_phrase_cols = np.zeros_like(n_words), pa.repeat("", len(batch))
            yield pa.record_batch(
                [batch["group"], *empty_phrase_cols, n_words], column_names
            )
            for length, starts, hashes, _ in words.phrases(
                freq_filter.value, max_words
            ):
                in_filter = (
                    freq_filter.value[_hashes_to_slots(hashes, len(freq_filter.value))]
                    != _UNSET_SLOT
                )
                starts, hashes = starts[in_filter], hashes[in_filter].view(np.int64)
                order = hashes.argsort()
                order = order[run_start_mask(hashes[order])]
                if len(seen_hashes):
                    nearest = seen_hashes.take(
                        np.searchsorted(seen_hashes, hashes[order]), mode="clip"
                    )
                    order = order[nearest != hashes[order]]
                starts, hashes = starts[order], hashes[order]
                phrase_words = (
                    word_strings.take(starts + offset) for offset in range(length)
                )
                phrases = pc.binary_join_element_wise(*phrase_words, " ")
                groups = batch["group"].take(words.rows[starts])
                yield pa.record_batch(
                    [groups, hashes, phrases, np.zeros_like(hashes)], column_names
                )
                new_hashes.append(hashes)
            seen_hashes = np.sort(
                np.concatenate(
                    [seen_hashes, *new_hashes]
                    if len(seen_hashes) < _CHUNK_SIZE
                    else new_hashes
                )
            )

    column_names = ["group", "hash", "phrase", "n_words"]
    extracted = texts.mapInArrow(
        extract_phrases, "group string, hash bigint, phrase string, n_words bigint"
    )
    return extracted.groupBy(*column_names[:-1]).agg(F.sum("n_words").alias("n_words"))


def frequent_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    n_shards: int,
    max_slots: int = MAX_FILTER_SLOTS,
) -> DataFrame:
    """Count phrases in non-null (`group`, `text`) rows and return (`group`, `phrase`, `count`).

    The result has every phrase of up to `max_words` words that occurs at least `min_count` times in
    its group, with words joined by single spaces. The empty phrase holds each group's total word
    count. `max_slots`, a power of two, caps the broadcast size in bytes without affecting results.
    """
    if min(min_count, max_words, n_shards) < 1 or max_words * n_shards >= _UNSET_SLOT:
        raise ValueError(
            f"Expected positive numbers, with max_words * n_shards below {_UNSET_SLOT}"
        )
    spark, metrics = texts.sparkSession, Observation()
    partitioned = repartition_for_compute(texts).observe(
        metrics, expr("nvl(sum(octet_length(text)), 0) AS bytes")
    )
    partitioned = partitioned.selectExpr(
        "*", f"int(monotonically_increasing_id() % {n_shards}) AS shard"
    )
    partitioned.write.parquet(
        path := scratch_path(spark, "shards"), None, "shard", "zstd"
    )
    shards = (
        spark.read.schema(partitioned.schema)
        .parquet(path)
        .withColumn("seed", xxhash64("group"))
    )

    n_ranges = max(
        shuffle_partitions(spark) // n_shards,
        metrics.get["bytes"] // _BYTES_PER_RANGE,
        1,
    )
    counting_pass = _CountingPass(min_count, max_words, n_shards, n_ranges)
    n_slots = 1 << (metrics.get["bytes"] // _BYTES_PER_FILTER_SLOT).bit_length()
    freq_filter = np.full(max(min(n_slots, max_slots), 64), _UNSET_SLOT, np.uint8)
    state = LoopState("phrase-counters")
    counters = None
    step = 0
    last_step = n_shards - 1
    while step <= last_step:
        broadcast_filter = spark.sparkContext.broadcast(freq_filter)
        shard_counts = counting_pass.scan(
            shards.filter(col("shard") == step % n_shards), broadcast_filter, step
        )
        partial_counts = (
            shard_counts.union(counters.drop("frequent")) if step else shard_counts
        )
        counters, _ = state.advance(counting_pass.add_up(partial_counts, step))
        broadcast_filter.destroy()
        if _mark_frequent_phrases(
            freq_filter, counters.filter(col("length") < max_words), step + 1
        ):
            last_step = step + n_shards
        step += 1

    _mark_frequent_phrases(freq_filter, counters, step)
    phrases = _extract_marked_phrases(
        shards.drop("shard"), spark.sparkContext.broadcast(freq_filter), max_words
    )
    phrase_counts = phrases.join(counters.select(inline("frequent")), "hash", "left")
    phrase_counts = phrase_counts.selectExpr(
        "group", "phrase", "if(phrase = '', n_words, count) AS count"
    )
    return stage(phrase_counts.dropna(), "frequent-phrases")
