"""Substring deduplication: remove long word sequences that occur in an earlier document.

Each shard of the corpus gets an FM-index (see `fm_index`). Text is queried against the index, and
an interval is reported wherever the matching statistics against earlier documents reach the window
length. To avoid querying every shard with every text, shards are built from *segments*: runs of
consecutive windows with the same anchor. The anchor is the window's minimizer, the smallest hash
among its word n-grams. Identical windows have the same anchor, and segments are sharded by anchor.

Anchors that occur in only one document are skipped. Duplicate segments are indexed once, then
queried once for their first document and once for all later ones. The segments of a hot anchor
(one with too much data for a shard) are re-split using longer anchors, up to the full window.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, lit, struct

from spanloom.llm.batches import (
    apply_to_rows,
    split_batches_by_bytes,
    byte_view,
    run_start_mask,
    from_bytes,
    group_starts,
    hash_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    find_word_spans,
    align_batches_to_groups,
)
from spanloom.llm.corpus import (
    ID,
    TEXT,
    text_digest,
    to_valid_text,
    unique_column_name,
    with_struct_fields,
)
from spanloom.llm.fm_index import FMIndex
from spanloom.runtime.bloom import BloomFilter
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.session import shuffle_partitions
from spanloom.runtime.sizing import repartition_for_compute
from spanloom.runtime.skew import join_skewed

MAX_ANCHOR_BYTES = 1 << 16
SHARD_BYTES = 5 << 19

_SEGMENTS_PER_RESPLIT = 7
_INTERVAL_SCHEMA = "doc bigint, key binary, start bigint, end bigint"


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining its halves, which may overlap."""
    if width == 1:
        return values
    halves = _sliding_reduce(values, width - width // 2, combine)
    return combine(halves[: -(width // 2)], halves[width // 2 :])


def _split_into_segments(
    texts_df: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Split (`doc`, `key`, `data`) rows into segments, each with its word offset and byte range."""
    max_windows = window - anchor_words + 1

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data"):
            data, offsets = byte_view(batch["data"])
            starts, ends, rows = find_word_spans(data, offsets)
            word_hashes = hash_slices(data, starts, ends)
            window_starts = np.flatnonzero(
                rows[window - 1 :] == rows[: max(len(rows) - window + 1, 0)]
            )
            anchors = _sliding_reduce(
                word_hashes, anchor_words, lambda left, right: mix64(left) + right
            )
            anchors = _sliding_reduce(anchors, max_windows, np.minimum)[window_starts]

            is_run_start = run_start_mask(anchors) | run_start_mask(rows[window_starts])
            run_starts = np.maximum.accumulate(window_starts * is_run_start)
            first_windows = np.flatnonzero(
                (window_starts - run_starts) % max_windows == 0
            )
            segment_starts = window_starts[first_windows]
            segment_ends = (
                segment_starts
                + np.diff(first_windows, append=len(window_starts))
                + window
                - 1
            )
            segment_rows, spans = rows[segment_starts], map(
                slice, segment_starts.tolist(), segment_ends.tolist()
            )
            digests = [xxhash.xxh3_128_digest(word_hashes[span]) for span in spans]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(segment_rows),
                    "key": batch["key"].take(segment_rows),
                    "word": segment_starts
                    - np.searchsorted(starts, offsets)[segment_rows],
                    "at": starts[segment_starts] - offsets[segment_rows],
                    "bytes": ends[segment_ends - 1] - starts[segment_starts],
                    "anchor": anchors[first_windows].view(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    position_fields = "word bigint, at bigint, bytes bigint"
    schema = f"doc bigint, key binary, {position_fields}, anchor bigint, digest binary"
    return texts_df.mapInArrow(segment_batches, schema)


def _fetch_segment_bytes(
    distinct_segments: DataFrame, n_segments: int, texts_df: DataFrame
) -> DataFrame:
    """Extract the bytes of each distinct segment from its `source` text."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data"):
            data, offsets = byte_view(batch["data"])
            segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + segments["at"]
            )
            byte_ranges, data = (
                zip(starts.tolist(), segments["bytes"].to_pylist()),
                data.tobytes(),
            )
            segment_data = pa.array(
                [data[start : start + size] for start, size in byte_ranges], pa.binary()
            )
            yield segments.drop_columns(["at", "bytes"]).append_column(
                "data", segment_data
            )

    metadata_cols = ["anchor", "digest", "first", "last", "earliest", "hot"]
    by_source = distinct_segments.groupBy("source.doc", "source.key")
    by_source = by_source.agg(
        collect_list(struct(*metadata_cols, "source.at", "source.bytes"))
    )
    sources = BloomFilter.of(
        distinct_segments.select("source.doc"), n_segments
    ).passing(texts_df, "doc")
    source_texts = sources.dropDuplicates(["doc", "key"])
    source_texts = source_texts.join(
        by_source.toDF("doc", "key", "wanted"), ["doc", "key"]
    ).select("data", "wanted")
    return source_texts.mapInArrow(
        extract_segments,
        distinct_segments.select(*metadata_cols, lit(b"").alias("data")).schema,
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index a shard, query it with its own segments, and return matches of at least `window` words."""
    word_lists = pc.ascii_split_whitespace(shard["data"].cast(pa.string()))
    symbols = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
    lengths = word_lists.value_lengths().to_numpy()
    first_doc, last_doc, earliest_doc = (
        shard[name].to_numpy() for name in ("first", "last", "earliest")
    )
    index = FMIndex(symbols, lengths_to_offsets(lengths), first_doc)

    first_rows = np.flatnonzero(first_doc > earliest_doc)
    later_rows = np.flatnonzero(last_doc > first_doc)
    query_rows = np.append(first_rows, later_rows)
    query_docs = np.append(first_doc[first_rows], last_doc[later_rows])
    query_symbols = symbols[
        concat_ranges(lengths_to_offsets(lengths)[query_rows], lengths[query_rows])
    ]
    offsets = lengths_to_offsets(lengths[query_rows])
    starts, ends, rows = runs(
        index.matching_statistics(query_symbols, offsets, query_docs) >= window, offsets
    )
    return pa.record_batch(
        {
            "doc": query_docs[rows],
            "key": shard["digest"].take(query_rows[rows]),
            "start": starts - offsets[rows],
            "end": ends - offsets[rows] + window - 1,
        }
    )


def _search_segments(distinct_segments: DataFrame, window: int) -> DataFrame:
    """Partition distinct segments by anchor into shards of bounded size, and search each shard."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "anchor"):
            starts = group_starts(batch, "anchor")
            starts = starts[
                run_start_mask(byte_view(batch["data"])[1][starts] // SHARD_BYTES)
            ]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield _search_shard(batch[start:stop], window)

    partitioned = distinct_segments.repartition(
        shuffle_partitions(distinct_segments.sparkSession), "anchor"
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_partition, _INTERVAL_SCHEMA
    )


def _find_seen_intervals(
    texts_df: DataFrame, window: int, anchor_words: int, max_anchor_bytes: int
) -> DataFrame:
    """Return possibly overlapping word ranges that also occur in documents with smaller ids."""
    segments = stage(
        _split_into_segments(texts_df, window, anchor_words), "word-segments"
    )
    anchors = segments.groupBy("anchor").agg(
        expr("min(doc) earliest"), F.max("doc").alias("to")
    )
    shared_anchors = anchors.filter("earliest < to").drop("to")
    shared_segments = stage(
        join_skewed(segments, shared_anchors, "anchor"), "shared-word-segments"
    )

    distinct_segments = shared_segments.groupBy("anchor", "earliest", "digest").agg(
        F.min(struct("doc", "key", "at", "bytes")).alias("source"),
        F.min("doc").alias("first"),
        F.max("doc").alias("last"),
    )
    is_hot = (F.sum("source.bytes") > max_anchor_bytes) & lit(anchor_words < window)
    distinct_segments = join_skewed(
        distinct_segments,
        distinct_segments.groupBy("anchor").agg(is_hot.alias("hot")),
        "anchor",
    )
    distinct_segments, n_segments = stage_and_count(
        distinct_segments, "distinct-word-segments"
    )
    segment_texts = _fetch_segment_bytes(distinct_segments, n_segments, texts_df)
    if distinct_segments.filter("hot").isEmpty():
        matches = _search_segments(segment_texts, window)
    else:
        segment_texts = stage(segment_texts, "segment-words")
        query_docs_expr = "explode(array_distinct(array(first, last))) AS doc"
        hot_segments = segment_texts.filter("hot").selectExpr(
            query_docs_expr, "digest AS key", "data"
        )
        next_anchor_words = window - (window - anchor_words) // _SEGMENTS_PER_RESPLIT
        matches = _find_seen_intervals(
            hot_segments, window, next_anchor_words, max_anchor_bytes
        )
        matches = matches.union(
            _search_segments(segment_texts.filter("NOT hot"), window)
        )

    matches = matches.toDF("asker", "digest", "start", "end").join(
        distinct_segments, "digest"
    )
    matches = matches.selectExpr(
        "digest", "first", "asker = first AS as_first", "start", "end"
    )
    occurrences = join_skewed(shared_segments, matches, "digest").filter(
        "(doc = first) = as_first"
    )
    return occurrences.selectExpr(
        "doc", "key", "word + start AS start", "word + end AS end"
    )


def _remove_spans(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
    data, offsets = byte_view(texts)
    starts, ends, _ = find_word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    flat_intervals = intervals.flatten()
    base_offsets = np.repeat(word_offsets[:-1], intervals.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(base_offsets + bound.to_numpy(), minlength=len(starts) + 1)
        for bound in flat_intervals.flatten()
    )
    span_starts, span_ends, rows = runs(
        np.cumsum(start_counts - end_counts)[:-1] > 0, word_offsets
    )

    byte_bounds = np.column_stack([starts[span_starts], ends[span_ends - 1]]).ravel()
    keep_mask = np.repeat(
        np.arange(len(byte_bounds) + 1) % 2 == 0,
        np.diff(np.r_[0, byte_bounds, len(data)]),
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    removed_bytes_before = lengths_to_offsets(byte_bounds[1::2] - byte_bounds[::2])[
        span_offsets
    ]
    spans = pa.record_batch(
        {
            "start": span_starts - word_offsets[rows],
            "end": span_ends - word_offsets[rows],
        }
    )
    columns = {
        "n_words": np.diff(word_offsets),
        "removed_spans": pa.ListArray.from_arrays(
            span_offsets.astype("i4"), spans.to_struct_array()
        ),
        "kept_text": from_bytes(data[keep_mask], offsets - removed_bytes_before).cast(
            pa.string()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_seen_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = ID,
    text_col: str = TEXT,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Deduplicate passages across documents, adding `n_words`, `removed_spans` and `kept_text`.

    Words are delimited by ASCII whitespace. A word is removed if it is part of `window` consecutive
    words that also occur in a row with a smaller integer id, so the first document keeps each
    passage. `removed_spans` lists the maximal removed runs as word offsets with exclusive ends.
    `kept_text` is the text without them; all whitespace outside the runs is preserved.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. Rows
    with a null id are excluded from matching. Null text is treated as empty, and long texts are
    searched in full. The three columns overwrite existing columns of the same name, and all others
    pass through. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word")
    text = to_valid_text(text_col)
    doc_id = col(id_col).cast("bigint")
    texts_df = repartition_for_compute(
        docs.select(doc_id.alias("doc"), text.cast("binary").alias("data")).dropna()
    )
    texts_df = texts_df.withColumn("key", text_digest(col("data")))
    matches = _find_seen_intervals(
        texts_df, window, max(window // 3, 1), max_anchor_bytes
    )
    matches = matches.groupBy("doc", "key").agg(collect_set(struct("start", "end")))
    matches, n_matched = stage_and_count(
        matches.toDF("doc", "key", "intervals"), "seen-passages"
    )

    # Prefilter so that only texts that may contain duplicate passages are shuffled.
    bloom_filter = BloomFilter.of(matches.select("doc"), n_matched)
    join_key = unique_column_name(docs, "identity")
    intervals_col = unique_column_name(docs, "intervals")
    candidates = bloom_filter.passing(docs, doc_id)
    candidates = candidates.withColumn(
        join_key, struct(doc_id.alias("doc"), text_digest(text).alias("key"))
    )
    matches = matches.select(struct("doc", "key"), "intervals").toDF(
        join_key, intervals_col
    )
    joined = candidates.join(matches, join_key, "left").drop(join_key)
    joined = joined.unionByName(
        bloom_filter.failing(docs, doc_id), allowMissingColumns=True
    )
    spans_field = "removed_spans array<struct<start bigint, end bigint>>"
    result_schema = f"n_words bigint, {spans_field}, kept_text string"
    result_struct = apply_to_rows(
        _remove_spans, [text, col(intervals_col)], result_schema
    )
    return with_struct_fields(joined, result_struct).drop(intervals_col)
