"""Tests for formatting conversations and parsing them back. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows
from tillstar.llm import chat

TEXT_MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in chat.PART_FIELDS.items())}>>"
MESSAGE_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS_TYPE}"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(frame):
    user_parts = [
        {"type": "text", "text": "😀 Is <image> this?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "here."},
    ]
    messages = frame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        MESSAGE_SCHEMA,
    )
    (result,) = chat.format_conversations(messages).collect()

    assert (
        result.formatted
        == "[INST]😀 Is <\\image> this?\n<image>\n<audio>[/INST]<s>See\n<document>\nhere.</s>"
    )
    assert [tuple(attachment)[1:] for attachment in result.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 512),
    ]
    assert all(
        result.formatted.startswith(f"<{attachment.type}>", attachment.start)
        for attachment in result.attachments
    )
    assert result.attachment_tokens == 566
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == ["See", "here."]
    with_end_marker = chat.format_conversations(messages, learn_end=True)
    assert_rows(
        with_end_marker.select(
            chat.read_loss_text(col("formatted"), col("loss_spans"))
        ),
        [("Seehere.</s>",)],
    )


def test_handles_null_parts_and_invalid_sizes(frame):
    invalid_parts = [
        None,
        {"type": "image", "width": -3},
        {"type": "audio", "seconds": float("nan")},
        {"type": "3d", "uri": "m"},
    ]
    (result,) = chat.format_conversations(
        frame([(None, 0, "tool", invalid_parts), (None, 1, None, None)], MESSAGE_SCHEMA)
    ).collect()
    assert (
        result.formatted
        == "[ROLE]tool[TURN]\n<image>\n<audio>\n<document>[/TURN][ROLE][TURN][/TURN]"
    )
    assert [attachment.tokens for attachment in result.attachments] == [1, 1, 256]


@pytest.mark.parametrize("turns_per_segment", [2, 512])
def test_escapes_markers_in_text_and_roles(frame, turns_per_segment):
    fragments = [
        *"<[]>/\\\n$😀",
        *"s> </s> <s> [INST] [/INST] INST] [TURN] [/TURN] [ROLE] <image>".split(),
    ]
    rng = random.Random(5)

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice([*chat.TURN_MARKERS, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", "long </s> " * 50_000)]
    rows = [
        (conv_id, turn - 2, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    messages = chat.to_text_messages(frame(rows, TEXT_MESSAGE_SCHEMA)).withColumns(
        {"start": lit("x"), "segment": lit("x")}
    )

    expected = []
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    segments = chat.format_conversations(messages, turns_per_segment=turns_per_segment)
    assert_rows(chat.audit_conversations(segments).drop("formatted_chars"), expected)


def test_keeps_duplicate_turns_in_deterministic_order(frame):
    rows = [
        (1, None, "user", "z"),
        *((1, 0, "user", text) for text in "baa"),
        (1, 0, "system", None),
    ]
    segments = chat.format_conversations(
        chat.to_text_messages(frame(rows, TEXT_MESSAGE_SCHEMA))
    ).orderBy("segment")
    assert "".join(
        row.formatted for row in segments.collect()
    ) == "[SYS][/SYS]" + "".join(f"[INST]{text}[/INST]" for text in "aabz")


def test_splits_long_conversation_into_segments_without_python_udfs(spark):
    messages = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    segments = chat.format_conversations(chat.to_text_messages(messages))
    assert segments.count() == 10
    assert not re.search(
        "Python|Arrow|Pandas",
        chat.audit_conversations(segments)
        ._jdf.queryExecution()
        .executedPlan()
        .toString(),
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        chat.audit_conversations(
            chat.format_conversations(frame([], MESSAGE_SCHEMA))
        ).collect()
        == []
    )
