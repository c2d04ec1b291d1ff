"""Streaming byte-level BPE: encode bytes to token ids and decode them, with constant-size state."""

import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from spanloom.llm.batches import (
    byte_view,
    run_start_mask,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from spanloom.llm.merges import TOKEN_ID, MergeTable, byte_alphabet

# End-of-text sentinel in the encoder's input, emitted as END_ID. It never occurs in valid UTF-8.
END_BYTE = b"\xff"
END_ID = 0xFFFFFFFF

_OTHER, _LETTER, _NUMBER, _SPACE, _ADDED = range(5)
# Contraction suffixes that the byte-level split pattern keeps attached to their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A piece boundary depends on the current character and the next two; one more may be truncated.
_SPLIT_LOOKAHEAD = 16


def _character_classes() -> np.ndarray:
    """Classify every code point using the same Unicode version as the `tokenizers` library."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


def _decode_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences that start at `offsets`."""
    lead_bytes = data[offsets].astype(np.int32)
    n_bytes = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> n_bytes)
    for step in (1, 2, 3):
        code_points = code_points << 6 | data.take(offsets + step, mode="clip") & 0x3F
    return np.minimum(code_points >> 6 * (4 - n_bytes), sys.maxunicode)


class ByteLevelModel:
    """BPE model from a tokenizer file. Requires the byte-level split pattern and no normalizer."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = ("single_word", "lstrip", "rstrip")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or config["model"].get("end_of_word_suffix")
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in unsupported_options
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._merges = MergeTable(config["model"])
        self._kinds = _character_classes()

        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        id_to_bytes = {token_id: content for content, token_id in added_tokens.items()}
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    char_to_byte[character] for character in token
                )
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self.token_bytes = np.diff(byte_view(self._spellings)[1])

        added_tokens[END_BYTE] = END_ID
        self._added = pa.array(list(added_tokens))
        self._added_ids = pa.array(
            [np.array(i, TOKEN_ID).tobytes() for i in added_tokens.values()]
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self.split_lookahead = _SPLIT_LOOKAHEAD + len(longest_first[0])
        self.merge_lookahead = max(
            self._merges.lookahead(self.token_bytes), self.split_lookahead
        )

    def piece_starts(self, text: bytes) -> np.ndarray:
        """Return the starting byte offsets of added tokens and split pattern matches."""
        data = np.frombuffer(text, np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        lead_bytes = data[char_offsets]
        char_classes = self._kinds[lead_bytes]
        multibyte_indices = np.flatnonzero(lead_bytes >= 0x80)
        char_classes[multibyte_indices] = self._kinds[
            _decode_code_points(data, char_offsets[multibyte_indices])
        ]
        added_spans = [match.span() for match in self._added_pattern.finditer(text)]
        added_starts, added_ends = (
            np.searchsorted(char_offsets, added_spans).reshape(-1, 2).T
        )
        char_classes[concat_ranges(added_starts, added_ends - added_starts)] = _ADDED

        is_start = run_start_mask(char_classes)
        is_start[added_starts] = True
        is_last_space = (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (lead_bytes[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(
            is_start & (lead_bytes == ord("'")) & (char_classes != _ADDED)
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(lead_bytes)]
            for step, letter in enumerate(suffix, 1):
                matches = matches[
                    (lead_bytes[matches + step] == letter)
                    & (char_classes[matches + step] == _LETTER)
                ]
            is_start[matches + 1] = False
            match_ends = matches + len(suffix) + 1
            is_start[match_ends[match_ends < len(lead_bytes)]] = True
        return char_offsets[is_start]

    def encode_pieces(self, pieces: pa.Array) -> pa.BinaryArray:
        dict_encoded = pieces.dictionary_encode()
        added_ids = self._added_ids.take(
            pc.index_in(dict_encoded.dictionary, self._added)
        )
        return pc.coalesce(
            added_ids, self._merges.encode(dict_encoded.dictionary)
        ).take(dict_encoded.indices)

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        return byte_view(tokens)[0].tobytes()


class StreamEncoder:
    """Incrementally encode arbitrary chunks of UTF-8, emitting each token id once it is stable.

    A token is stable once its piece has ended, or once `merge_lookahead` bytes of the piece follow
    it. The `held` buffer therefore never exceeds the two lookaheads plus one token, regardless of
    piece length.
    """

    def __init__(self, model: ByteLevelModel):
        self._model = model
        self.held = b""
        self._unbroken = 0

    def feed(self, data: bytes) -> np.ndarray:
        """Consume a chunk of input and return the newly stable ids. END_BYTE terminates each text."""
        model, text = self._model, self.held + data
        is_terminated = text.endswith(END_BYTE)
        safe_end = len(text) if is_terminated else len(text) - model.split_lookahead
        if safe_end <= 0:
            self.held = text
            return np.empty(0, TOKEN_ID)

        starts = model.piece_starts(text)
        first, stop = np.searchsorted(starts, [max(self._unbroken, 1), safe_end])
        boundaries = np.r_[0, starts[first:stop], safe_end]
        encoded, offsets = byte_view(model.encode_pieces(from_bytes(text, boundaries)))
        ids = encoded.view(TOKEN_ID)

        n_stable, bytes_consumed = len(ids), safe_end
        if not is_terminated:
            tail_start = offsets[-2] // TOKEN_ID.itemsize
            token_offsets = boundaries[-2] + lengths_to_offsets(
                model.token_bytes.take(ids[tail_start:], mode="clip")
            )
            n_stable_tail = np.count_nonzero(
                token_offsets[1:] <= safe_end - model.merge_lookahead
            )
            n_stable = tail_start + n_stable_tail
            bytes_consumed = token_offsets[n_stable_tail]
        self.held, self._unbroken = text[bytes_consumed:], safe_end - bytes_consumed
        return ids[:n_stable]


class StreamDecoder:
    """Incrementally decode token ids to text, buffering any incomplete trailing UTF-8 sequence.

    Each maximal invalid byte sequence is replaced with one U+FFFD.
    """

    def __init__(self, model: ByteLevelModel):
        self._model = model
        self.held = b""

    def feed(self, ids: np.ndarray) -> str:
        data = self.held + self._model.spell(ids)
        n_pending = n_missing = 0
        for byte in data[-3:]:
            if byte >= 0xC0:
                n_pending = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and n_missing > 1:
                n_pending = n_pending + 1
                n_missing = n_missing - 1
            else:
                n_pending = n_missing = 0
        n_complete = len(data) - n_pending
        self.held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder."""
        pending, self.held = self.held, b""
        return pending.decode(errors="replace")
