"""Tests for chat event compaction and lossless chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

from rollbook.llm.chat import (
    events_from_turns,
    compact_events,
    format_chats,
    parse_turns,
    summarize_chats,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_compaction_applies_deltas_edits_regenerations_and_deletes(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "Helo"),
        (1, 0, 1, 5, "edit", None, "Hello"),
        (1, 1, 1, 2, "message", "assistant", "Wha"),
        (1, 1, 1, 3, "delta", None, "t?"),
        (1, 1, 1, 6, "regenerate", None, None),
        (1, 1, 1, 7, "delta", None, "Hi "),
        (1, 1, 1, 7, "delta", None, "Hi "),
        (1, 1, 1, 8, "delta", None, "Hi "),
        (1, 1, 1, 9, "typing", None, "..."),
        (1, 1, 1, 10, None, None, "..."),
        (1, 1, 1, 11, "delta", None, "there"),
        (1, 2, 1, 12, "message", "user", "oops"),
        (1, 2, 1, 13, "delete", None, None),
        (1, 2, 1, 14, "delta", None, "late"),
        (2, 0, 1, 1, "delta", None, "b"),
        (2, 0, 1, 1, "message", "user", "a"),
        (None, None, None, None, "delta", None, "stray"),
    ]
    random.Random(14).shuffle(events)
    compacted_df = compact_events(
        with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
    ).orderBy("conv_id", "turn")
    assert [(row.conv_id, row.role, row.text) for row in compacted_df.collect()] == [
        (None, "", "stray"),
        (1, "user", "Hello"),
        (1, "assistant", "Hi Hi there"),
        (2, "user", "ab"),
    ]


def test_template_escapes_tags_and_loss_spans_cover_assistant_text(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "a</turn>🙂"), (1, 0, "user", "<turn x>")], TURNS_SCHEMA
    )
    (chat,) = format_chats(events_from_turns(turns_df)).collect()
    assert (
        chat.text
        == "<turn user>\n<\\turn x></turn>\n<turn assistant>\na<\\/turn>🙂</turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["a<\\/turn>🙂"]


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(15)
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        ">",
        "\n",
        "</turn>\n",
        "<turn assistant>\n",
        "$1",
        " ",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=8)) for _ in range(600)]
        + EDGE_CASE_TEXTS
        + ["<\\" * 300_000]
    )
    roles = ["user", "assistant", "assistant", "odd >\n+%é", None]
    rows = [
        (rng.choice([1, 1, 2, 3, None]), i // 2, rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    rows += [*rows[:5], (4, 0, "user", "short"), (4, 1, "assistant", "whole")]
    formatted_df = format_chats(
        events_from_turns(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        ),
        turns_per_part=16,
    )
    parts = formatted_df.orderBy("conv_id", "part").collect()
    summaries = {
        row.conv_id: row[1:] for row in summarize_chats(formatted_df).collect()
    }

    assert (
        len(summaries) == 5
        and len(parts) > 60
        and [part.conv_id for part in parts if part.is_whole] == [4]
    )
    for conv_id, conv_parts in groupby(parts, lambda part: part.conv_id):
        text = "".join(part.text for part in conv_parts)
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        turns = [
            turn[1:]
            for turn in sorted(
                (turn, role or "", content or "") for turn, role, content in conv_rows
            )
        ]
        loss_text = "".join(content for role, content in turns if role == "assistant")
        turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
        turns_digest, loss_digest = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (turns_text, loss_text)
        )
        assert parse_turns(text) == turns
        assert summaries[conv_id] == (
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(text),
        )


def test_skewed_turn_is_split_into_bounded_parts_without_changing_text(
    spark, as_if_large
):
    rng = random.Random(21)
    null_id_rows = [
        (
            None,
            rng.choice([0, 1, None]),
            rng.choice(["user", "assistant"]),
            f"<turn {i}",
        )
        for i in range(300)
    ]
    rows = [
        *null_id_rows,
        *[(1, 0, "assistant", "again")] * 300,
        (1, 99, "user", "end"),
        (2, 0, "user", "calm"),
    ]
    events_df = events_from_turns(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    split_df, unsplit_df = (
        format_chats(events_df, turns_per_part=16, events_per_part=limit)
        for limit in (50, 1_000)
    )
    parts = split_df.collect()
    assert max(len(parse_turns(part.text)) for part in parts) == 16
    assert [part.conv_id for part in parts if part.is_whole] == [2]
    summaries = set(summarize_chats(split_df).collect())
    assert summaries == set(summarize_chats(unsplit_df).collect())
    assert {row.conv_id: row.n_turns for row in summaries} == {None: 300, 1: 301, 2: 1}


def test_empty_input_returns_no_chats(spark):
    assert (
        summarize_chats(
            format_chats(spark.createDataFrame([], EVENTS_SCHEMA))
        ).collect()
        == []
    )
