"""Test chat formatting and round-trip parsing. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from platesift.llm.chat_formatting import format_conversations
from platesift.llm.jobs import chat_digests, read_table
from tests.llm.support import (
    sorted_rows,
    generate_text,
    uses_python_udf,
    get_table_rows,
)


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string, part string, id string"
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], schema)


def expected_formatted_chats(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        yield conv_id, len(conv_turns), turns_digest, len(loss_text), loss_digest


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "B"),
        (1, 0, "user", "😀<|im_end|>"),
        (1, 1, "assistant", "A"),
    ]
    (row,) = format_conversations(turns(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nA<|im_sep|>B<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["A", "B"]


def test_sample_conversations_round_trip(spark, medium_tables):
    rows = get_table_rows(
        medium_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    result_df = chat_digests(read_table(spark, medium_tables, "conversations"))
    assert sorted_rows(result_df.drop("formatted_chars")) == sorted_rows(
        expected_formatted_chats(rows)
    )
    assert not uses_python_udf(result_df)


def test_text_and_role_cannot_inject_template_tokens(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "%+ é",
    ]

    def make_payload(limit):
        return "".join(rng.choices(fragments, k=rng.randrange(limit)))

    rows = [
        (n % 40, n, rng.choice(["assistant", make_payload(3)]), make_payload(9))
        for n in range(400)
    ]
    assert sorted_rows(
        chat_digests(turns(spark, rows)).drop("formatted_chars")
    ) == sorted_rows(expected_formatted_chats(rows))


def test_edge_case_rows(spark, no_broadcasts):
    rows = [
        (1, 0, "assistant", None),
        (1, 1, None, "no role"),
        (1, None, "assistant", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, -900, "system", ""),
        (None, 0, "user", "no id"),
        (None, None, None, None),
        (
            3,
            7,
            "assistant",
            generate_text(0, 200_000),
        ),
    ]
    assert sorted_rows(
        chat_digests(turns(spark, rows)).drop("formatted_chars")
    ) == sorted_rows(expected_formatted_chats(rows))


@pytest.mark.parametrize("numbers", [3_000, 2])
def test_splits_long_conversation_into_bounded_parts(spark, tight_limits, numbers):
    rows = [
        (1, n % numbers, ("user", "assistant")[n % 3 > 0], f"{n % 700}")
        for n in range(3_000)
    ]
    parts = (
        format_conversations(turns(spark, rows)).select(F.size("loss_spans")).collect()
    )
    assert len(parts) == 6 and max(parts)[0] <= 512
    assert sorted_rows(
        chat_digests(turns(spark, rows)).drop("formatted_chars")
    ) == sorted_rows(expected_formatted_chats(rows))


def test_empty_input(spark):
    assert chat_digests(turns(spark, [])).collect() == []
