"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spanloom.llm.batches import (
    byte_view,
    run_start_mask,
    iter_chunk_slices,
    from_bytes,
    concat_ranges,
    concat_groups,
)
from spanloom.llm.corpus import ID, TEXT, to_valid_text
from spanloom.llm.merges import TOKEN_ID, MergeTable
from spanloom.runtime.sizing import repartition_for_compute

# Config of tokenizers that lowercase their input and drop whitespace.
_WORD_LEVEL_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Words that this config only lowercases and splits by character class: ASCII except `'` and `<`,
# and the precomposed letters of Latin-1, Latin Extended-A (except U+0130) and Cyrillic.
_PLAIN_WORD = "^[!-&(-;=-~À-ÖØ-öø-įı-žЀ-џ]+$"
_CHUNK_BYTES = 4 << 20


class DocumentEncoder:
    """Encode text to the same ids as `tokenizers`, without special tokens, padding or truncation.

    If the tokenizer encodes words independently, each distinct word in a chunk is encoded once.
    Words matching `_PLAIN_WORD` are batch-encoded by `MergeTable`, which is many times faster.
    """

    def __init__(self, path: str):
        self._source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._source)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        is_word_level = all(
            config[key] == value for key, value in _WORD_LEVEL_SETTINGS.items()
        )
        is_word_level &= all(
            "<" in token and token.split() == [token] for token in added_tokens
        )
        self._merges = MergeTable(config["model"]) if is_word_level else None

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._merges is None:
            return self._encode_any(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary, _PLAIN_WORD
        ).to_numpy(False)
        ids = pa.concat_arrays(
            [
                self._encode_plain(dict_encoded.dictionary.filter(is_plain)),
                self._encode_any(dict_encoded.dictionary.filter(~is_plain)),
            ]
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return concat_groups(
            ids.take(positions).take(dict_encoded.indices), words.offsets.to_numpy()
        )

    def _encode_any(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = (
            self._library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_plain(self, words: pa.Array) -> pa.BinaryArray:
        data, offsets = byte_view(pc.utf8_lower(words))
        is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        is_start = np.append(
            run_start_mask(is_letter) | run_start_mask(is_digit) | is_digit, True
        )
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        dict_encoded = from_bytes(data, boundaries).dictionary_encode()
        ids = self._merges.encode(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_groups(ids, np.searchsorted(boundaries, offsets))


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return `id_col`, `piece`, `start`, `length` and `token_ids` for each piece of each row.

    Each document is tokenized and `end_id` is appended, so null or empty text yields one token.
    Only documents longer than `max_tokens` are split, into full pieces and a remainder. `token_ids`
    holds little-endian unsigned 32-bit integers. Rows with null or duplicate ids are processed like
    any other, and extra columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token")
    encoder = DocumentEncoder(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                data, offsets = byte_view(encoder.encode(batch["text"][chunk]))
                offsets //= TOKEN_ID.itemsize
                ids = np.insert(data.view(TOKEN_ID), offsets[1:], end_id)
                offsets += np.arange(len(offsets))
                piece_counts = -(-np.diff(offsets) // max_tokens)
                piece_rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                boundaries = np.append(
                    offsets[piece_rows] + piece_indices * max_tokens, len(ids)
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk].take(piece_rows),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_tokens,
                        "length": np.diff(boundaries),
                        "token_ids": from_bytes(ids, TOKEN_ID.itemsize * boundaries),
                    }
                )

    texts_df = repartition_for_compute(
        docs.select(col(id_col).alias("id"), to_valid_text(text_col).alias("text"))
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, token_ids binary"
    return texts_df.mapInArrow(tokenize_and_split, schema).withColumnRenamed(
        "id", id_col
    )
