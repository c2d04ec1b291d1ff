import hashlib
import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanloom.llm.bpe import decode_tokens, encode_texts
from spanloom.llm.corpus import read_corpus, get_tokenizer_path
from spanloom.llm.merges import byte_alphabet
from spanloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from spanloom.llm.transducers import (
    END_BYTE,
    END_ID,
    ByteLevelModel,
    StreamDecoder,
    StreamEncoder,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aerslvtmd' \n\té1!😀中\xa0\x1c\x85İ́",
    "  ",
    "'ll",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join) | st.text()


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def model(path):
    return ByteLevelModel(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(model, texts, chunk_size):
    """Encode texts in chunks and return the token ids and the peak buffer size in bytes."""
    data = b"".join(text.encode() + END_BYTE for text in texts)
    encoder = StreamEncoder(model)
    ids, max_buffered = [], 0
    for start in range(0, len(data), chunk_size):
        ids += encoder.feed(data[start : start + chunk_size]).tolist()
        max_buffered = max(max_buffered, len(encoder.held))
    return ids, max_buffered


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4), portion=st.sampled_from([3, 17, 1000]))
def test_token_ids_are_independent_of_chunk_size(model, library, texts, portion):
    expected = [
        i for text in texts for i in [*encode_with_reference(library, text), END_ID]
    ]
    assert encode_in_chunks(model, texts, portion)[0] == expected


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "-=", "ÃÂ", "ethains", "0123456789", "中文"]
)
def test_encodes_long_pretoken_in_constant_memory(model, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=6_000)) + "x"
    ids, max_buffered = encode_in_chunks(model, [text], 701)
    assert ids[:-1] == encode_with_reference(library, text)
    assert (
        max_buffered
        <= model.merge_lookahead + model.split_lookahead + model.token_bytes.max()
    )


def test_lookahead_covers_right_to_left_merge_chain(path, tmp_path):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    merges = [[a, b] for a, b in zip(letters, letters[1:])][::-1]
    tokens = byte_alphabet() + [a + b for a, b in merges]
    config = json.loads(Tokenizer.from_file(path).to_str()) | {"added_tokens": []}
    config["model"] |= {
        "merges": merges,
        "vocab": {token: i for i, token in enumerate(tokens)},
    }
    (tmp_path / "chain.json").write_text(json.dumps(config))
    chain_model = ByteLevelModel(tmp_path / "chain.json")
    reference = Tokenizer.from_str(json.dumps(config))
    assert (
        encode_with_reference(reference, letters)[0]
        != encode_with_reference(reference, letters[:-1])[0]
    )
    assert chain_model.merge_lookahead == len(letters) - 1
    for text in (letters, letters[:-1]):
        assert encode_in_chunks(chain_model, [text + " " * 99], 1)[0][
            :-1
        ] == encode_with_reference(reference, text + " " * 99)


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=12))
def test_stream_decoder_matches_reference_on_partial_utf8(model, library, ids):
    decoder = StreamDecoder(model)
    text = "".join(decoder.feed(np.array([i])) for i in ids) + decoder.finish()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(300, 1) * 1100),
        (2, "a <|endoftext|><|endoftext|>'s"),
    ]
    decoded = decode_tokens(encode_texts(documents(spark, rows), path), path)
    expected = [
        (
            doc_id,
            np.array(encode_with_reference(library, text), "<u4").tobytes(),
            text or "",
            "extra",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        decoded.select("doc_id", "token_ids", "decoded_text", "key"), expected
    )
    assert encode_texts(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelModel(get_tokenizer_path(WORD_TOKENIZER))


def test_round_trip_report_matches_reference(spark, tiny_dir, library):
    def build_expected_row(doc_id, text):
        ids = np.array(encode_with_reference(library, text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    docs = read_corpus(spark, tiny_dir).select("doc_id", "text").collect()
    assert_same_rows(
        bpe_round_trip(spark, tiny_dir), [build_expected_row(*doc) for doc in docs]
    )
