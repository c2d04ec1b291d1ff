"""Format chat conversations by columnar byte assembly, and parse the formatted text.

Each turn is written as `<|im_start|>role`, a newline, its text, `<|im_end|>` and another newline.
Texts and roles are escaped by inserting a backslash after each `<` followed by `|` or a backslash.
This is reversible and leaves no control tokens in them. Newlines in roles are percent-encoded.

No Python string is built per turn. Each task computes the lengths and offsets of all segments in a
batch, then scatters headers and contents into a single preallocated Arrow buffer.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from spanloom.llm.batches import (
    byte_view,
    iter_chunk_slices,
    group_starts,
    lengths_to_offsets,
    concat_ranges,
    align_batches_to_groups,
)
from spanloom.llm.corpus import to_valid_text
from spanloom.operators.ranking import running_totals
from spanloom.runtime.scratch import stage, stage_and_count
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 1024

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def _escape(strings: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(strings, "<\\", "<\\\\"), "<|", "<\\|"
    )


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the original, unescaped role and text of each turn."""
    return [
        (unescape(unquote(role)), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _format_turn_batch(
    turns: pa.RecordBatch, loss_roles: Sequence[str], mask_end: bool
) -> pa.RecordBatch:
    roles = pc.replace_substring(_escape(turns["role"]), "%", "%25")
    roles = pc.replace_substring(roles, "\n", "%0A")
    segments = [TURN_START, roles, "\n", _escape(turns["text"]), TURN_END, "\n"]
    text_index = 3

    def compute_offsets(length_fn) -> np.ndarray:
        """Return the start offset of each segment of each turn, plus the final end offset."""
        lengths = [
            len(s) if isinstance(s, str) else length_fn(s).to_numpy() for s in segments
        ]
        return lengths_to_offsets(
            np.stack(np.broadcast_arrays(*lengths), axis=1).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    stride = len(segments)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        starts = byte_offsets[index:-1:stride]
        if isinstance(segment, str):
            output[starts[:, None] + np.arange(len(segment))] = list(segment.encode())
            continue
        for chunk in iter_chunk_slices(segment):
            data, offsets = byte_view(segment[chunk])
            if len(offsets) == 2:
                output[starts[chunk.start] :][: len(data)] = data
            else:
                output[concat_ranges(starts[chunk], np.diff(offsets))] = data

    part_starts = group_starts(turns, "id", "part")
    boundaries = np.append(part_starts, len(turns))
    buffers = [None, pa.py_buffer(byte_offsets[stride * boundaries]), buffer]
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(part_starts), buffers
    ).cast(pa.string())

    loss_turns = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(loss_roles, pa.string()))
    )
    part_offsets = np.repeat(char_offsets[stride * part_starts], np.diff(boundaries))[
        loss_turns
    ]
    spans = {
        "start": char_offsets[stride * loss_turns + text_index] - part_offsets,
        "end": char_offsets[stride * loss_turns + text_index + 1 + mask_end]
        - part_offsets,
    }
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_turns, boundaries).astype(np.int32),
        pa.record_batch(spans).to_struct_array(),
    )
    keys = {name: turns[name].take(part_starts) for name in ("id", "part")}
    return pa.record_batch(keys | {"formatted": formatted, "loss_spans": loss_spans})


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part`. Turns are numbered, in slices, only for conversations over `turns_per_part`."""
    turns = turns.withColumn("key", struct("id"))
    turn_counts = turns.groupBy("key").count()
    long_chats, n_long = stage_and_count(
        turn_counts.filter(col("count") > turns_per_part), "long-chats"
    )
    parts = turns.withColumn("part", lit(0).cast("bigint"))
    if n_long:
        long_chats = (
            broadcast(long_chats) if n_long <= MAX_BROADCAST_ROWS else long_chats
        )
        long_turns = turns.join(long_chats, "key", "left_semi").withColumn(
            "turns", lit(1)
        )
        long_turns = stage(
            long_turns.withColumn("row", monotonically_increasing_id()), "turns"
        )
        numbered = running_totals(
            long_turns, ["key"], [*_TURN_SORT_COLUMNS, "row"], "turns"
        )
        numbered = numbered.withColumn(
            "part", expr(f"turns_before div {turns_per_part}")
        )
        parts = parts.join(long_chats, "key", "left_anti").unionByName(
            numbered.select(parts.columns)
        )
    return parts.drop("key")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    mask_end_marker: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows (`conv_id`, `turn`, `role`, `text`) as one `formatted` text per conversation.

    A conversation with more than `turns_per_part` turns is split into rows numbered by `part`, so
    that separate tasks can format it. Concatenating the parts in order gives the full text.
    `loss_spans` holds the code-point ranges of the texts of `loss_roles`, each including its end
    marker if `mask_end_marker` is set.

    Turns are sorted by `turn` (nulls first), then by role and text. Duplicate rows are kept, and a
    null role or text is treated as empty. Rows with a null `conv_id` form a single conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    role, text = (to_valid_text(name).alias(name) for name in ("role", "text"))
    turns = turns.select(col("conv_id").alias("id"), "turn", role, text)
    turns = _assign_parts(turns, turns_per_part)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "id", "part"):
            yield _format_turn_batch(batch, loss_roles, mask_end_marker)

    schema = (
        f"id {turns.schema['id'].dataType.simpleString()}, part bigint, formatted string, "
        "loss_spans array<struct<start bigint, end bigint>>"
    )
    sorted_turns = turns.repartition("id", "part").sortWithinPartitions(
        "id", "part", *_TURN_SORT_COLUMNS
    )
    return sorted_turns.mapInArrow(format_partition, schema).withColumnRenamed(
        "id", "conv_id"
    )
