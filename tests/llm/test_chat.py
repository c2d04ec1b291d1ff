"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import lit

from spanloom.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    parse_turns,
    unescape,
)
from spanloom.llm.chat_audit import digest_conversations
from tests.support import assert_same_rows, collect_sorted_rows, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    "\\",
    "<|",
    "<\\|",
    "\n",
    "%0A",
    "😀",
    "ok",
    TURN_START,
    TURN_END,
]


def test_formats_conversation_with_loss_spans(spark):
    turns = table(
        spark, [(7, 2, "assistant", "né<|x"), (7, 1, "user", "hi")], TURN_SCHEMA
    )
    text = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nné<\\|x<|im_end|>\n"
    assert collect_sorted_rows(format_conversations(turns)) == [
        (7, 0, text, ((52, 58),))
    ]
    assert collect_sorted_rows(format_conversations(turns, ["user"], True)) == [
        (7, 0, text, ((17, 29),))
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    conv_ids = [1] * 20 + [*range(2, 30), None]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(5)]),
            rng.choice(["user", "assistant", None, random_text()]),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (2, 9, "assistant", "long <|" * 400_000)]
    turns = table(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["id", "part", "key"], lit(0))
    )
    parts = sorted(
        format_conversations(turns, turns_per_part=16).collect(), key=lambda p: p.part
    )

    for conv_id in {row[0] for row in rows}:
        conv_turns = [row for row in rows if row[0] == conv_id]
        conv_turns = sorted(
            (-1 if n is None else n, role or "", text or "")
            for _, n, role, text in conv_turns
        )
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.part for part in conv_parts] == list(
            range(-(-len(conv_turns) // 16))
        )
        full_text = "".join(part.formatted for part in conv_parts)
        assert parse_turns(full_text) == [(role, text) for _, role, text in conv_turns]
        assert full_text.count("<|") == 2 * len(conv_turns)
        loss_texts = [
            unescape(part.formatted[a:b])
            for part in conv_parts
            for a, b in part.loss_spans
        ]
        assert loss_texts == [
            text for _, role, text in conv_turns if role == "assistant"
        ]


def test_output_digests_match_input_turns(spark):
    def sha256(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    messages = [None, "long <|" * 100_000, *FRAGMENTS]
    turns = [
        (n, "assistant" if n % 3 else "user", text) for n, text in enumerate(messages)
    ]
    conversations = {1: turns, 2: turns[:1], None: [turns[4]] * 2}
    expected = []
    for conv_id, conv_turns in conversations.items():
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        conv_digest = sha256(f"{role}\n{text or ''}\n" for _, role, text in conv_turns)
        expected.append(
            (conv_id, len(conv_turns), conv_digest, len(loss_text), sha256(loss_text))
        )
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in conv_turns[::-1]
    ]
    formatted = format_conversations(table(spark, rows, TURN_SCHEMA), turns_per_part=4)
    digests = digest_conversations(formatted.withColumn("n_turns", lit("extra")))
    assert_same_rows(digests.drop("formatted_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(table(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
    assert format_conversations(table(spark, [], TURN_SCHEMA)).collect() == []
