"""Compute audit digests of conversations by parsing only their formatted text."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.llm.chat import parse_turns, unescape

_CHAT_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    """Compute a conversation's digests and counts incrementally, one formatted part at a time."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and return one digest row per conversation.

    `turns_sha256` hashes the role and text, each followed by a newline, of all `n_turns` turns.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. A digest cannot be
    parallelised, so a single task streams each conversation, holding one part at a time.

    Duplicate turns are all counted, null texts are treated as empty, and turns with a null id form
    a single conversation. Other columns are ignored, and empty input produces empty output.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHAT_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(rows, 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    parts = formatted.select("conv_id", "part", "formatted", "loss_spans").repartition(
        "conv_id"
    )
    return parts.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, _CHAT_DIGEST_SCHEMA
    )
