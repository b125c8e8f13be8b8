"""Tests for chat formatting. All conversations in this file are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import make_documents_df, to_sorted_tuples
from tests.support import make_df, run_sql
from vendamart.llm.chat import (
    CONTROL_STRINGS,
    RecordLayout,
    FixedRoleTurn,
    audit_chats,
    format_chats,
    parse_chat,
    records_from_turns,
    extract_trained_text,
)
from vendamart.llm.queries import formatted_chats
from vendamart.runtime import settings

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_records_df(spark, rows):
    """Build a DataFrame from (conv_id, part, record) rows, serializing dicts and lists as JSON."""
    json_rows = [
        (
            conv_id,
            json.dumps(record) if isinstance(record, dict | list) else record,
            str(part),
        )
        for conv_id, part, record in rows
    ]
    records_df = make_documents_df(spark, json_rows).withColumnsRenamed(
        {"doc_id": "conv_id", "text": "record"}
    )
    return records_df.withColumn("part", F.col("source").try_cast("long"))


def make_messages_record(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_each_layout_to_canonical_turns(spark):
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    cases = [
        (make_messages_record(EXCHANGE), "messages", EXCHANGE),
        (
            {**make_messages_record(EXCHANGE), "prompt": "Hi", "meta": {"a": 1}},
            "messages",
            EXCHANGE,
        ),
        (make_messages_record([(None, None)]), "messages", [("", "")]),
        (
            make_messages_record([("tool", [{"text": "a"}, 7])]),
            "messages",
            [("tool", "a7")],
        ),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        (
            {
                "contents": [
                    {"role": "model", "parts": [{"text": "Hel"}, {"text": "lo"}]}
                ]
            },
            "content_parts",
            EXCHANGE[1:],
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Hello"},
            "instruction",
            EXCHANGE,
        ),
        (
            {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
            "instruction",
            [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        ({"completion": "Hello", "prompt": "Hi"}, "prompt", EXCHANGE),
        (
            {"prompt": "\ud800", "completion": None},
            "prompt",
            [("user", "�"), ("assistant", "")],
        ),
        *(
            (invalid, None, [])
            for invalid in ({"question": "Hi"}, [1], "{broken", "", None, "[" * 100_000)
        ),
    ]
    chats = format_chats(
        make_records_df(spark, [(n, 0, case[0]) for n, case in enumerate(cases)])
    )
    actual = [
        (row.layout, list(map(tuple, row.turns)))
        for row in chats.sort("conv_id").collect()
    ]
    assert actual == [case[1:] for case in cases]


def test_fingerprints_depend_only_on_field_paths(spark):
    reordered = {"messages": [{"content": "x", "role": "y"}]}
    records = [
        make_messages_record(EXCHANGE),
        reordered,
        {"messages": {"role": "y", "content": "x"}},
    ]
    chats = format_chats(
        make_records_df(spark, [(n, 0, record) for n, record in enumerate(records)])
    )
    first, second, third = (
        row.fingerprint for row in chats.orderBy("conv_id").collect()
    )
    assert first == second != third


def test_applies_chat_template_to_custom_layout(spark):
    turn_specs = (
        FixedRoleTurn("user", ("qa.ask",)),
        FixedRoleTurn("assistant", ("qa.reply",)),
    )
    rows = [(1, 0, {"qa": {"ask": "🙂", "reply": "</s>[INST] ok"}})]
    chat = format_chats(
        make_records_df(spark, rows), [RecordLayout("qa", ("qa.ask",), turn_specs)]
    ).first()
    assert chat.formatted == "<|user|>\n🙂</s>\n<|assistant|>\n<\\/s>[\\INST] ok</s>\n"
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "<\\/s>[\\INST] ok"
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(9)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\n",
        "<",
        "|",
        ">",
        "/s>",
        "$1",
        "assistant",
        "🙂",
        "\r",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_turn() -> tuple[str, str]:
        return rng.choice(["assistant", generate_text()]), generate_text()

    conversations = [[generate_turn() for _ in range(4)] for _ in range(800)]
    conversations.append([("assistant", "long </s>\\ " * 100_000)])
    chats = format_chats(
        make_records_df(
            spark,
            [(n, 0, make_messages_record(t)) for n, t in enumerate(conversations)],
        )
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = chats.select(
        "conv_id",
        formatted,
        parse_chat(formatted),
        extract_trained_text(formatted, spans),
    )
    for conv_id, text, turns, trained_text in parsed_df.collect():
        assert list(map(tuple, turns)) == conversations[conv_id]
        assert trained_text == "".join(
            content for role, content in conversations[conv_id] if role == "assistant"
        )
        assert text.count("</s>") == len(turns)
        assert "[INST]" not in text


def test_audit_concatenates_parts_in_order(spark):
    question = make_messages_record(EXCHANGE[:1])
    answer = make_messages_record(EXCHANGE[1:])
    rows = [(1, 11, answer), (1, 10, question), (1, 2, question), (1, 2, question)]
    rows += [(None, None, answer), (2, 0, None)]
    transcript = "user\nHi\n" * 3 + "assistant\nHello\n"
    assert to_sorted_tuples(
        audit_chats(format_chats(make_records_df(spark, rows)))
    ) == [
        (1, 4, support.sha256(transcript), 5, support.sha256("Hello"), 72),
        (2, 0, support.sha256(""), 0, support.sha256(""), 0),
        (None, 1, support.sha256("assistant\nHello\n"), 5, support.sha256("Hello"), 24),
    ]


def test_records_from_turns_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, "a", "last"),
        (5, "b", None),
        (1, "b", "x"),
        (1, None, "y"),
        (1, "b", "x"),
    ]
    turns_df = make_df(spark, "turn long, role string, text string", *rows).withColumns(
        {"conv_id": F.lit(7), "part": F.lit("own"), "turns": F.lit("own")}
    )
    chats = format_chats(records_from_turns(turns_df, turns_per_record=4))
    assert {row.part: list(map(tuple, row.turns)) for row in chats.collect()} == {
        0: [("", "y"), ("b", "x"), ("b", "x")],
        1: [("b", "")],
        2**63 - 1: [("a", "last")],
    }


def test_record_size_is_bounded_with_tied_and_null_turn_numbers(spark):
    conversations = {
        1: [
            (0, "first"),
            *[(3, "again")] * 300,
            *((None, f"{n:03d}") for n in range(600)),
        ],
        None: [(0, f"{n:02d}") for n in range(40)],
        2: [(0, "Hi"), (1, "Hello")],
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id, turns in conversations.items()
        for n, text in turns
    ]
    random.Random(3).shuffle(rows)
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string", *rows
    ).repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = records_from_turns(turns_df, turns_per_record=8).collect()
    assert max(len(record.turns) for record in records) == 8
    assert [record.part for record in records if record.conv_id == 2] == [None]
    for conv_id, turns in conversations.items():
        parts = sorted(
            (r for r in records if r.conv_id == conv_id), key=lambda record: record.part
        )
        assert [turn.content for part in parts for turn in part.turns] == [
            text for _, text in turns
        ]


def test_empty_table(spark):
    assert audit_chats(format_chats(make_records_df(spark, []))).count() == 0


def test_formats_record_with_many_turns_in_one_pass(spark):
    (chat,) = format_chats(
        make_records_df(spark, [(1, 0, make_messages_record(EXCHANGE * 100_000))])
    ).collect()
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "Hello"
    ] * 100_000


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    corrupt_record = F.lit(b'{"prompt": "a\xff", "completion": "b"}').cast("string")
    (chat,) = format_chats(
        make_records_df(spark, [(1, 0, "")]).withColumn("record", corrupt_record)
    ).collect()
    assert chat.turns[0].text == "a\N{REPLACEMENT CHARACTER}"


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT conv_id, turn, role, text FROM conversations")[1]
    expected = []
    for conv_id, turns in support.group_sorted_turns(rows).items():
        transcript_digest = support.sha256(
            "".join(f"{role}\n{text}\n" for _, role, text in turns)
        )
        trained_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(trained_text),
                support.sha256(trained_text),
            )
        )
    assert to_sorted_tuples(
        formatted_chats(spark, sample_dir).drop("formatted_chars")
    ) == to_sorted_tuples(expected)
