"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

A window is a substring of `min_bytes` bytes. Its anchor (minimizer) is the smallest hash among its
shorter substrings, so equal windows have equal anchors and each anchor can be processed
independently. Consecutive windows with the same anchor form a segment. A segment whose anchor
occurs only once contains no repeat. The others are partitioned by anchor, and each task computes
the Burrows-Wheeler transform (BWT) of its segments in small shards and merges the results (see
`bwt`). Repeats are the intervals of the merged suffix order with a common prefix of `min_bytes`.

Identical texts and segments are processed once, with their copy count. If every segment of an
anchor has duplicates, all its windows are known to repeat and the merge is skipped. If an anchor is
hot (too much data for one group), its segments are split again with longer anchors. The last anchor
length is the full window, where equal anchors imply equal segments and no merge is needed.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from spanloom.functions.evaluation import evaluate_once
from spanloom.llm.batches import (
    apply_to_chunks,
    byte_view,
    run_start_mask,
    iter_chunk_slices,
    from_bytes,
    group_starts,
    hash_slices,
    mix64,
    concat_ranges,
    runs,
    align_batches_to_groups,
)
from spanloom.llm.bwt import find_repeated_ranges
from spanloom.llm.corpus import (
    TEXT,
    DistinctTexts,
    text_digest,
    to_valid_text,
    unique_column_name,
)
from spanloom.runtime.scratch import (
    scratch_path,
    stage,
    stage_and_count,
    transient_scratch,
)
from spanloom.runtime.session import shuffle_partitions
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS
from spanloom.runtime.skew import join_skewed

MAX_ANCHOR_BYTES = 1 << 17
MAX_WINDOW_BYTES = 1 << 14

_OCCURRENCE_COUNT_EXPR = "sum(copies + int(periodic)) AS uses"
_SEGMENTS_PER_RESPLIT = 7
_SCAN_BYTES = 1 << 15
_MERGE_BYTES = 3 << 19
_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | 1


def _anchor_lengths(window: int) -> list[int]:
    """Return anchor lengths from a quarter window to a full one, with similar fan-out per split."""
    lengths = [max(window // 4, 1)]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // _SEGMENTS_PER_RESPLIT)
    return lengths


def _sliding_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce every sliding window of `length` values in a logarithmic number of passes."""
    covered = 1
    for multiplier in _MULTIPLIERS[: (length - 1).bit_length()]:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:], multiplier)
        covered = covered + step
    return values


def _anchor_events(
    data: np.ndarray, window: int, anchor_length: int
) -> list[np.ndarray]:
    """Slide the window over `data` and find where its anchor changes or recurs.

    Returns the positions where the anchor changes, the new anchor at each, and the positions where
    the anchor is unchanged although its substring just left the window, meaning that it recurs.
    """
    events = []
    for offset in range(0, len(data) - window + 1, _SCAN_BYTES):
        start = max(offset - 1, 0)
        chunk = data[start : offset + _SCAN_BYTES + window - 1].astype(np.uint64)
        hashes = (
            _sliding_reduce(
                chunk, anchor_length, lambda a, b, multiplier: a * multiplier + b
            )
            * _MULTIPLIERS[-1]
        )
        min_hashes = _sliding_reduce(
            hashes, window - anchor_length + 1, lambda a, b, _: np.minimum(a, b)
        )
        changed = run_start_mask(min_hashes)
        recurrences = (
            np.flatnonzero(
                ~changed[1:] & (hashes[: len(min_hashes) - 1] == min_hashes[1:])
            )
            + 1
        )
        changed = np.flatnonzero(changed)[offset - start :]
        events.append(
            (changed + start, min_hashes[changed].view(np.int64), recurrences + start)
        )
    return [np.concatenate(column) for column in zip(*events)]


def _split_into_segments(
    strings: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Split (`key`, `data`, `copies`) rows into segments of at most twice the window length."""
    max_windows = window - anchor_length + 1

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = byte_view(batch["data"])
        changed, anchors, recurrences = _anchor_events(data, window, anchor_length)
        starts = np.union1d(changed, offsets[:-1])
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[row_ids + 1] - window + 1
        )
        counts = np.maximum(-((starts - stops) // max_windows), 0)
        starts = np.repeat(starts, counts) + max_windows * concat_ranges(0, counts)
        stops = np.minimum(np.repeat(stops, counts), starts + max_windows)
        row_ids = np.repeat(row_ids, counts)
        ends = stops + window - 1
        view = memoryview(data)
        spans = map(slice, starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(view[span]) for span in spans]
        return pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "copies": batch["copies"].take(row_ids),
                "start": (starts - offsets[row_ids]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[np.searchsorted(changed, starts, "right") - 1],
                "periodic": np.searchsorted(recurrences, starts, "right")
                < np.searchsorted(recurrences, stops),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = _SCAN_BYTES * min(max_windows, 64)
        for batch in batches:
            yield from (
                split_batch(batch[chunk])
                for chunk in iter_chunk_slices(batch["data"], chunk_bytes)
            )

    return strings.filter(F.length("data") >= window).mapInArrow(
        split_partition,
        "key binary, copies bigint, start int, length int, anchor bigint, periodic boolean, "
        "digest binary",
    )


def _fetch_segment_bytes(
    distinct_segments: DataFrame, strings: DataFrame
) -> tuple[DataFrame, bool]:
    """Fetch each distinct segment from one source string, and report whether any anchor is hot."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in iter_chunk_slices(full_batch["data"])
        ):
            data, offsets = byte_view(batch["data"])
            requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + requests["start"]
            )
            spans, data = (
                zip(starts.tolist(), requests["length"].to_pylist()),
                data.tobytes(),
            )
            segment_bytes = pa.array(
                [data[start : start + length] for start, length in spans], pa.binary()
            )
            yield requests.drop_columns(["start", "length"]).append_column(
                "data", segment_bytes
            )

    request_expr = "struct(anchor, hot, digest AS key, copies, source.start, length)"
    requests = distinct_segments.groupBy("source.key").agg(
        expr(f"collect_list({request_expr}) AS wanted")
    )
    observation = Observation()
    metrics = expr("count(*) AS holders"), expr("bool_or(array_max(wanted.hot)) AS hot")
    requests = stage(requests.observe(observation, *metrics), "wanted-segments")
    if observation.get["holders"] <= MAX_BROADCAST_ROWS:
        strings = strings.join(broadcast(requests.select("key")), "key", "left_semi")
    sources = strings.join(requests, "key").select("data", "wanted")
    schema = "anchor bigint, hot boolean, key binary, copies bigint, data binary"
    return sources.mapInArrow(extract_segments, schema), bool(observation.get["hot"])


def _merge_by_anchor(segments: DataFrame, window: int) -> DataFrame:
    """Find the repeated ranges within segments, in chunks that never split an anchor group."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "anchor"):
            starts = group_starts(batch, "anchor")
            starts = starts[
                run_start_mask(byte_view(batch["data"])[1][starts] // _MERGE_BYTES)
            ]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                chunk = batch[start:stop]
                row_ids, *bounds = find_repeated_ranges(
                    chunk["data"], chunk["copies"].to_numpy(), window
                )
                yield pa.record_batch(
                    [chunk["key"].take(row_ids), *bounds], ["key", "start", "end"]
                )

    partitioned = segments.repartition(
        shuffle_partitions(segments.sparkSession), "anchor"
    )
    ordered = partitioned.sortWithinPartitions(xxhash64("anchor"), "anchor")
    return ordered.mapInArrow(search_partition, "key binary, start bigint, end bigint")


def _filter_shared_segments(segments: DataFrame, key_col: str) -> DataFrame:
    """Keep the segments whose `key_col` value (anchor or digest) occurs more than once."""
    counts = segments.groupBy(key_col).agg(expr(_OCCURRENCE_COUNT_EXPR))
    return join_skewed(segments, counts.filter("uses > 1"), key_col, "left_semi")


def _find_maximal_repeats(
    strings: DataFrame,
    window: int,
    anchors: Sequence[int],
    max_anchor_bytes: int,
    all_hot: bool = False,
) -> DataFrame:
    """Return the maximal repeated ranges (`key`, `start`, `end`) of (`key`, `data`, `copies`).

    `all_hot` skips the shared-anchor prefilter, since such strings share most of their anchors.
    """
    segments = stage(_split_into_segments(strings, window, anchors[0]), "segments")
    if anchors[0] == window:
        duplicates = _filter_shared_segments(segments, "digest").selectExpr(
            "key", "bigint(start) AS start"
        )
        return _merge_overlapping_ranges(
            duplicates.withColumn("end", col("start") + window)
        )
    shared = (
        segments
        if all_hot
        else stage(_filter_shared_segments(segments, "anchor"), "shared-segments")
    )

    distinct_segments = shared.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"),
        bool_or("periodic").alias("periodic"),
        F.min(struct("key", "start")).alias("source"),
    )
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        (F.sum("length") > max_anchor_bytes).alias("hot"),
        (F.min("copies") > 1).alias("known"),
        expr(_OCCURRENCE_COUNT_EXPR),
    )
    distinct_segments = join_skewed(
        distinct_segments, anchor_stats.filter("uses > 1").drop("uses"), "anchor"
    )
    distinct_segments = stage(distinct_segments.drop("periodic"), "distinct-segments")
    fetched, any_hot = _fetch_segment_bytes(
        distinct_segments.filter("NOT known"), strings
    )
    if any_hot:
        fetched = stage(fetched, "segment-bytes")
        hot_ranges = _find_maximal_repeats(
            fetched.filter("hot"), window, anchors[1:], max_anchor_bytes, all_hot=True
        )
        segment_ranges = _merge_by_anchor(fetched.filter("NOT hot"), window).union(
            hot_ranges
        )
    else:
        segment_ranges = _merge_by_anchor(fetched, window)

    segment_ranges = segment_ranges.union(
        distinct_segments.filter("known").selectExpr("digest", "0", "length")
    )
    occurrences = shared.join(segment_ranges.toDF("digest", "first", "last"), "digest")
    return _merge_overlapping_ranges(
        occurrences.selectExpr("key", "start + first AS start", "start + last AS end")
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each string."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    numbered = flagged.withColumn("run", F.sum("opens").over(window_spec))
    merged = numbered.groupBy("key", "run").agg(F.min("start"), F.max("end"))
    return merged.drop("run").toDF("key", "start", "end")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs((data != 0x20) & (data - np.uint8(0x09) > 0x04), offsets)[:2]


def _encode_words(strings: DataFrame, dtype: type[np.unsignedinteger]) -> DataFrame:
    """Encode each string as a sequence of word hashes, one `dtype` value per word."""

    def encode(texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        starts, ends = _words(data, offsets)
        codes = hash_slices(data, starts, ends).astype(dtype)
        return from_bytes(codes, codes.itemsize * np.searchsorted(starts, offsets))

    encoded = strings.withColumn("data", apply_to_chunks(encode, col("data"), "binary"))
    return stage(encoded, "word-codes")


def _count_passage_words(
    strings: DataFrame, min_words: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the `key` and word count (`words`) of each range of repeated word sequences."""
    window = 4 * min_words
    encoded = _encode_words(strings, np.uint32)
    repeats = _find_maximal_repeats(
        encoded, window, _anchor_lengths(window), max_anchor_bytes
    )
    return repeats.selectExpr("key", "end div 4 - (start + 3) div 4 AS words")


def _extract_excerpts(strings: DataFrame, word_ranges: DataFrame) -> DataFrame:
    """Extract word ranges from their `source` strings, padded by one word on each side."""

    def extract_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in iter_chunk_slices(full_batch["data"])
        ):
            data, offsets = byte_view(batch["data"])
            starts, ends = _words(data, offsets)
            row_ids = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            word_offsets, requests = (
                np.searchsorted(starts, offsets),
                batch["wanted"].flatten(),
            )
            start_word, stop_word = (
                word_offsets[row_ids] + bound.to_numpy() for bound in requests.flatten()
            )
            starts = starts[np.maximum(start_word - 1, word_offsets[row_ids])]
            ends = ends[np.minimum(stop_word, word_offsets[row_ids + 1] - 1)]
            excerpts = [data[start:end].tobytes() for start, end in zip(starts, ends)]
            yield pa.record_batch(
                {
                    "source": batch["key"].take(row_ids),
                    "at": starts - offsets[row_ids],
                    "key": pa.array(map(xxhash.xxh3_128_digest, excerpts), pa.binary()),
                    "data": pa.array(excerpts, pa.binary()),
                    "copies": batch["copies"].take(row_ids),
                }
            )

    requests = word_ranges.groupBy("key").agg(
        expr("collect_list(struct(start, end)) AS wanted")
    )
    requests, n_sources = stage_and_count(requests, "wanted-excerpts")
    if n_sources <= MAX_BROADCAST_ROWS:
        strings = strings.join(broadcast(requests.select("key")), "key", "left_semi")
    schema = "source binary, at bigint, key binary, data binary, copies bigint"
    return stage(
        strings.join(requests, "key").mapInArrow(extract_ranges, schema), "excerpts"
    )


def _find_repeated_word_ranges(
    strings: DataFrame, min_words: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the repeated ranges of at least `min_words` words, regardless of byte length.

    Searching all bytes with such a short window would be expensive. The inner words of a repeat
    are complete and identical in every copy, so searching one-byte word hashes finds all candidates.
    """
    inner_words = min_words - 2
    min_bytes = 2 * min_words - 1
    encoded = _encode_words(strings, np.uint8)
    excerpts = _extract_excerpts(
        strings,
        _find_maximal_repeats(
            encoded, inner_words, _anchor_lengths(inner_words), max_anchor_bytes
        ),
    )
    distinct = excerpts.groupBy("key", "data").agg(F.sum("copies").alias("copies"))
    repeats = _find_maximal_repeats(
        distinct, min_bytes, _anchor_lengths(min_bytes), max_anchor_bytes
    )
    n_words = (
        r"regexp_count(string(substr(data, int(start + 1), int(end - start))), r'\S+')"
    )
    matches = join_skewed(excerpts, repeats, "key").filter(f"{n_words} >= {min_words}")
    return matches.selectExpr("source AS key", "at + start AS start", "at + end AS end")


def _run_and_stage_search(
    search: Callable[..., DataFrame], strings: DataFrame, *args
) -> DataFrame:
    """Run a search, stage its result, and delete its intermediate tables before the next search."""
    spark = strings.sparkSession
    path = scratch_path(spark, "search-result")
    with transient_scratch(spark):
        result = search(strings, *args)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    kept_bytes, kept_text = [], []
    for data, spans in zip(texts.to_pylist(), removed.to_pylist()):
        bounds = [
            0,
            *(bound for span in spans or () for bound in span.values()),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        kept_bytes.append(b"".join(parts))
        kept_text.append("".join(part.decode(errors="ignore") for part in parts))
    columns = [pa.array(kept_bytes, pa.binary()), pa.array(kept_text, pa.string())]
    return pa.StructArray.from_arrays(columns, ["bytes", "text"])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    text_col: str = TEXT,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, adding `removed_spans`, `kept_bytes` and `kept_text` to each row.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also occurs
    elsewhere: in another row, a duplicate row or the same text, including overlaps. All occurrences
    are removed. `removed_spans` lists the maximal removed ranges as end-exclusive byte offsets.
    `kept_bytes` holds the remaining bytes, and `kept_text` decodes them, dropping partial characters.

    With `min_words`, repeated sequences of that many words are also removed, even if shorter than
    `min_bytes`. Words are delimited by ASCII whitespace, and a partial word at either end counts.

    `passage_words` removes nothing, but adds `n_passage_words`: the number of words in a text that
    lie in repeated sequences of that many whole words. It reveals repeated passages that have too
    few bytes to be removed. For this count, words are compared by 32-bit hashes.

    Null texts are treated as empty, and long texts are not truncated. Ids are ignored. The added
    columns replace any of the same name, and all others pass through.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    if min_words is not None and not 3 <= min_words <= MAX_WINDOW_BYTES // 2:
        raise ValueError(f"min_words must lie between 3 and {MAX_WINDOW_BYTES // 2}")
    if passage_words is not None and not 1 <= passage_words <= MAX_WINDOW_BYTES // 4:
        raise ValueError(
            f"passage_words must lie between 1 and {MAX_WINDOW_BYTES // 4}"
        )
    texts = DistinctTexts.of(docs, text_col, lit(0)).texts
    strings = texts.selectExpr("digest AS key", "binary(text) AS data", "copies")
    spans = _run_and_stage_search(
        _find_maximal_repeats,
        strings,
        min_bytes,
        _anchor_lengths(min_bytes),
        max_anchor_bytes,
    )
    if min_words is not None:
        word_spans = _run_and_stage_search(
            _find_repeated_word_ranges, strings, min_words, max_anchor_bytes
        )
        spans = _merge_overlapping_ranges(spans.union(word_spans))
    spans = spans.withColumn("words", lit(0))
    if passage_words is not None:
        passages = _run_and_stage_search(
            _count_passage_words, strings, passage_words, max_anchor_bytes
        )
        spans = spans.unionByName(passages, allowMissingColumns=True)
    spans, n_spans = stage_and_count(spans, "repeats")

    key_col, spans_col, words_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("key", "found", "words", "cut")
    )
    sorted_spans = expr(
        "sort_array(collect_list(if(start IS NULL, null, struct(start, end))))"
    )
    spans = (
        spans.groupBy("key")
        .agg(sorted_spans, F.sum("words"))
        .toDF(key_col, spans_col, words_col)
    )
    text = to_valid_text(text_col)
    rows = docs.withColumn(key_col, text_digest(text))
    if n_spans <= MAX_BROADCAST_ROWS:
        rows = rows.join(broadcast(spans), key_col, "left")
    else:
        rows = join_skewed(rows, spans, key_col, "left")

    has_no_spans = isnull(spans_col)
    udf_input = when(has_no_spans, "").otherwise(text).cast("binary")
    remove_spans_udf = arrow_udf(_remove_spans, "bytes binary, text string")
    rows = rows.withColumn(
        cleaned_col, evaluate_once(remove_spans_udf(udf_input, spans_col))
    )
    output_columns = {
        "removed_spans": coalesce(spans_col, array()),
        "kept_bytes": when(has_no_spans, text.cast("binary")).otherwise(
            col(cleaned_col)["bytes"]
        ),
        "kept_text": when(has_no_spans, text).otherwise(col(cleaned_col)["text"]),
    }
    if passage_words is not None:
        output_columns["n_passage_words"] = coalesce(words_col, lit(0))
    return rows.withColumns(output_columns).drop(
        key_col, spans_col, words_col, cleaned_col
    )
