"""BPE encoding and decoding of a corpus using streaming transducers with bounded lookahead.

Encoding and decoding each take a single pass with no shuffle. Each task feeds its texts to the
encoder in fixed-size windows, so its working memory is independent of text and word length.

Rows are processed independently, including duplicates. Null texts and null ids are treated as
empty. Added-token strings in a text are encoded as those tokens and decode to the same strings.
Output columns replace input columns of the same name; all other columns pass through.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from spanloom.llm.batches import CHUNK_BYTES, apply_to_chunks, byte_view, from_bytes
from spanloom.llm.corpus import TEXT, to_valid_text, with_struct_fields
from spanloom.llm.merges import TOKEN_ID
from spanloom.llm.transducers import (
    END_BYTE,
    END_ID,
    ByteLevelModel,
    StreamDecoder,
    StreamEncoder,
)
from spanloom.runtime.sizing import repartition_for_compute

_DECODE_WINDOW_IDS = 1 << 16


def _encode(model: ByteLevelModel, texts: pa.Array) -> pa.BinaryArray:
    data, offsets = byte_view(texts)
    stream = np.insert(data, offsets[1:], END_BYTE[0])
    encoder = StreamEncoder(model)
    windows = (stream[i : i + CHUNK_BYTES] for i in range(0, len(stream), CHUNK_BYTES))
    ids = np.concatenate([encoder.feed(window.tobytes()) for window in windows])
    ends = np.flatnonzero(ids == END_ID)
    offsets = np.r_[0, ends - np.arange(len(ends))]
    return from_bytes(np.delete(ids, ends), TOKEN_ID.itemsize * offsets)


def _decode(model: ByteLevelModel, token_ids: pa.Array) -> pa.StringArray:
    decoder = StreamDecoder(model)
    texts = []
    for value in token_ids.to_pylist():
        ids = np.frombuffer(value, TOKEN_ID)
        starts = range(0, len(ids), _DECODE_WINDOW_IDS)
        parts = [decoder.feed(ids[i : i + _DECODE_WINDOW_IDS]) for i in starts]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame, tokenizer_path: str, text_col: str = TEXT
) -> DataFrame:
    """Add `token_ids`, each text's token ids packed as little-endian unsigned 32-bit integers."""
    model = ByteLevelModel(tokenizer_path)
    ids = apply_to_chunks(
        lambda texts: _encode(model, texts), to_valid_text(text_col), "binary"
    )
    return repartition_for_compute(docs).withColumn("token_ids", ids)


def decode_tokens(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text`. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    model = ByteLevelModel(tokenizer_path)
    ids = coalesce(ids_col, lit(b""))
    decoded = apply_to_chunks(lambda values: _decode(model, values), ids, "string")
    return df.withColumn("decoded_text", decoded)


def round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = TEXT) -> DataFrame:
    """Add `token_ids` and `decoded_text`, using one Python worker per task instead of two."""
    model = ByteLevelModel(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = _encode(model, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(model, ids)], ["token_ids", "decoded_text"]
        )

    result_type = "token_ids binary, decoded_text string"
    results = apply_to_chunks(encode_and_decode, to_valid_text(text_col), result_type)
    return with_struct_fields(repartition_for_compute(docs), results)
