"""Tests for formatting and parsing conversations. All conversation turns are synthetic."""

import random

from pyspark.sql.functions import col

from shipseal.llm import chat
from tests.llm.corpora import with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chat(formatted_df):
    loss_texts = chat.extract_loss_texts(col("formatted"), col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": chat.parse_turns(col("formatted")), "loss": loss_texts}
    )


def test_attachments_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Which [IMAGE:1]?"},
        {"type": "image", "uri": "a", "width": 57, "height": 28},
    ]
    answer = [
        {"type": "audio", "uri": "b", "seconds": 1.01},
        {"type": "text", "text": "This."},
    ]
    rows = [
        (1, 0, "user", question),
        (1, 1, "assistant", [*answer, {"uri": "c", "pages": 2}]),
    ]
    rows += [(1, 2, "tool", [{"type": "image"}, None]), (1, 3, "user", None)]
    messages = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, content array<{chat.PART_SCHEMA}>"
    )
    (row,) = parse_formatted_chat(
        chat.format_conversations(messages, col("content"))
    ).collect()
    assert row.formatted == (
        "[INST]Which [\\IMAGE:1]?\n[IMAGE:1]</s>[/INST][AUDIO:2]\nThis.\n[DOCUMENT:3]</s>"
        "[ROLE]tool[/ROLE][IMAGE:4]\n</s>[INST]</s>"
    )
    expected = [
        (1, "image", "a", 3),
        (2, "audio", "b", 26),
        (3, "document", "c", 2048),
        (4, "image", None, 1),
    ]
    assert [
        attachment[:4] for attachment in row.attachments
    ] == expected and row.attachment_tokens == 2078
    assert all(
        row.formatted[a.start : a.stop] == f"[{a.kind.upper()}:{a.number}]"
        for a in row.attachments
    )
    assert row.loss == ["This."] and row.n_turns == 4


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        *"[<\\/]>$\n\U0001f6f0",
        "s>",
        "INST]",
        "</s>",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
        "[\\INST]",
        "[AUDIO:1]",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice([*chat.ROLE_PREFIXES, make_fuzz_text()]), make_fuzz_text())
            for _ in range(6)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    actual = sorted(
        parse_formatted_chat(
            chat.format_conversations(
                spark.createDataFrame(rows[::-1], MESSAGES_SCHEMA)
            )
        ).collect()
    )
    assert [row.turns for row in actual] == conversations
    assert [row.loss for row in actual] == [
        [text for role, text in turns if role == "assistant"] for turns in conversations
    ]


def test_splits_long_conversation_into_sections_without_python_udfs(spark, capsys):
    messages = spark.range(2500).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    sections = chat.format_conversations(messages).orderBy("section")
    rows = sections.collect()
    assert [row.n_turns for row in rows] == [1024, 1024, 452]
    assert "".join(row.formatted for row in rows) == "".join(
        f"[INST]{turn}</s>" for turn in range(2500)
    )
    sections.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "é" * 500_000
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    rows += [(1, 0, None, None), (1, 1, "assistant", long_text)]
    messages = with_conflicting_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    actual_df = (
        parse_formatted_chat(chat.format_conversations(messages))
        .orderBy("conv_id", "section")
        .select("turns", "loss")
    )
    tied_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    assert actual_df.collect() == [
        (tied_turns, []),
        ([("user", "last")], []),
        ([("", ""), ("assistant", long_text)], [long_text]),
    ]
    assert chat.format_conversations(messages.limit(0)).collect() == []
