"""Build training text from chat logs by compacting events into final messages and rendering them with a loss mask.

A turn is rendered as `<turn ROLE>`, a newline, its text, `</turn>` and a newline. The role is URL-encoded. Within the
text, a `<` followed by zero or more backslashes and then `turn` or `/turn` is escaped with one extra backslash, so
message content cannot open or close a turn. Removing that backslash restores the original text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.spans import prefix_scan
from rollbook.llm.tables import broadcast_if_small
from rollbook.operators.numbering import number_rows
from rollbook.scratch import materialize

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 256
EVENTS_PER_PART = 1 << 14

_MESSAGE_ORDER = ["turn", "first_seq", "role", "text"]
_TURN_TAG_LOOKAHEAD = r"(?=\\*+/?turn)"
_ESCAPED_TAG_PATTERN = re.compile(rf"<\\{_TURN_TAG_LOOKAHEAD}")
_CLOSING_TAG = "</turn>\n"
_TURN_PATTERN = re.compile(rf"<turn ([^>]*)>\n(.*?){_CLOSING_TAG}", re.DOTALL)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert each (conv_id, turn, role, text) row into a `message` event.

    Rows that share a turn remain separate messages, even if they are exact duplicates.
    """
    messages = turns.select("conv_id", "turn", "role", "text")
    return messages.withColumns(
        {
            "message_id": F.monotonically_increasing_id(),
            "seq": F.lit(0),
            "kind": F.lit(MESSAGE),
        }
    )


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compact an event log into its final messages (conv_id, part, turn, first_seq, role, text).

    An event is (conv_id, turn, message_id, seq, kind, role, text), and each message's events apply in `seq` order.
    `message`, `edit` and `regenerate` overwrite the text, `delta` appends to it, and `delete` removes the message until
    the next overwrite. The latest non-null role is used. A part is a range of `turns_per_part` turns. The log is
    shuffled once, by message, so even a very long conversation is distributed across tasks.

    Duplicate events are deduplicated, and events with an unknown or null kind are dropped. Ties in `seq` are broken by
    kind and text, with deltas last, and a null `seq` sorts first. A null text or role is treated as empty. A null
    conv_id, turn or message_id is a valid key that sorts first. Other columns are ignored; empty input returns no rows.
    """
    return _compact_log(_to_event_log(events, turns_per_part)).drop("message_id")


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    events_per_part: int = EVENTS_PER_PART,
) -> DataFrame:
    """Compact a log as in `compact_events` and render it as (conv_id, part, is_whole, text, loss_spans).

    A conversation's text is its parts concatenated in order. Nearly all have a single part, flagged by `is_whole`.
    Messages within a turn are ordered by their first event, then by role and text. `loss_spans` holds the (start, end)
    code point offsets of the `trained_role` texts within the part. Texts are never truncated.

    The log is shuffled once, by conversation and part. If a part has more than `events_per_part` events, for example
    due to a null conv_id or heavy duplication, the conversation is treated as skewed: it is sorted across tasks and
    split every `turns_per_part` messages instead. The text is the same, and no task has to hold the whole skewed part.
    """
    log = _to_event_log(events, turns_per_part)
    sizes = (
        log.groupBy("conv_id", "part")
        .count()
        .groupBy(F.col("conv_id").alias("long_id"))
    )
    sizes = sizes.agg(
        F.count("*").alias("parts"), (F.max("count") > events_per_part).alias("crowded")
    )
    multipart_chats = materialize(sizes.where("parts > 1 OR crowded"))
    same_chat = F.equal_null("conv_id", "long_id")

    def render_by_turns(df: DataFrame) -> DataFrame:
        return _render_messages(
            _compact_log(df.repartition("conv_id", "part")), trained_role
        )

    if multipart_chats.where("crowded").isEmpty():
        formatted = render_by_turns(log)
    else:
        skewed_chats = broadcast_if_small(multipart_chats.where("crowded"))
        # Materialize first so that generated message ids stay stable across task retries.
        messages = materialize(
            _compact_log(materialize(log.join(skewed_chats, same_chat, "left_semi")))
        )
        ranked = number_rows(
            messages, "place", ["conv_id", *_MESSAGE_ORDER, "message_id"]
        )
        rebalanced = _render_messages(
            ranked.withColumn("part", _part_index("place", turns_per_part)),
            trained_role,
        )
        formatted = render_by_turns(
            log.join(skewed_chats, same_chat, "left_anti")
        ).union(rebalanced)
    with_sizes = formatted.join(broadcast_if_small(multipart_chats), same_chat, "left")
    return with_sizes.select(
        "conv_id",
        "part",
        F.col("parts").isNull().alias("is_whole"),
        "text",
        "loss_spans",
    )


def _to_event_log(events: DataFrame, turns_per_part: int) -> DataFrame:
    is_delta = F.col("kind") == DELTA
    part = _part_index("turn", turns_per_part)
    event = F.struct(
        "seq",
        is_delta.alias("adds"),
        "kind",
        F.col("text").cast("string").alias("text"),
        "role",
    )
    return events.where(F.col("kind").isin(*KINDS)).select(
        "conv_id", part, "turn", "message_id", event.alias("event")
    )


def _compact_log(log: DataFrame) -> DataFrame:
    message_key = ["conv_id", "part", "turn", "message_id"]
    history = F.col("history")
    histories = log.groupBy(*message_key).agg(
        F.array_sort(F.collect_set("event")).alias("history")
    )
    last_reset_index = F.array_max(
        F.transform(history, lambda event, i: F.when(event["adds"], 1).otherwise(i + 1))
    )
    current = histories.withColumn(
        "current", F.slice(history, last_reset_index, F.size(history))
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact(history["role"]), F.lit(-1)).cast("string"),
        F.lit(""),
    )
    value_columns = (
        history[0]["seq"].alias("first_seq"),
        role.alias("role"),
        F.array_join("current.text", "").alias("text"),
    )
    return current.where(F.col("current")[0]["kind"] != DELETE).select(
        *message_key, *value_columns
    )


def _render_messages(messages: DataFrame, trained_role: str) -> DataFrame:
    opening_tag = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n")).alias(
        "opening"
    )
    body = F.regexp_replace("text", f"<{_TURN_TAG_LOOKAHEAD}", r"<\\").alias("body")
    turn = F.struct(*_MESSAGE_ORDER, opening_tag, body)
    parts = messages.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(_CLOSING_TAG)
        span = F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))
        return F.when(turn["role"] == trained_role, span)

    rendered = F.transform(
        "turns",
        lambda turn: F.concat(turn["opening"], turn["body"], F.lit(_CLOSING_TAG)),
    )
    end_offsets = prefix_scan(
        F.transform("rendered", lambda text: F.length(text)),
        lambda acc, length: acc + length,
    )
    spans = F.array_compact(F.zip_with("turns", end_offsets, get_loss_span)).alias(
        "loss_spans"
    )
    text = F.array_join("rendered", "").alias("text")
    return parts.withColumn("rendered", rendered).select("conv_id", "part", text, spans)


def _part_index(column_name: str, part_size: int) -> Column:
    return F.expr(f"{column_name} DIV {int(part_size)}").alias("part")


def unescape(body: str) -> str:
    return _ESCAPED_TAG_PATTERN.sub("<", body)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one (role, text) pair per turn."""
    return [
        (unquote_plus(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(text)
    ]


def summarize_chats(formatted: DataFrame) -> DataFrame:
    """Parse rendered parts and return per-conversation counts and checksums for reconciliation with the source.

    Returns n_turns, turns_sha256 (over role, newline, text and newline for each turn), loss_chars and loss_sha256 (over
    the unescaped text in the loss spans) and formatted_chars. Only multipart conversations are shuffled, and their
    parts are hashed incrementally, one at a time.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        summaries = (
            _summarize_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(summaries, 4096):
            yield pa.RecordBatch.from_pylist(list(rows), _SUMMARY_SCHEMA)

    schema = from_arrow_schema(_SUMMARY_SCHEMA)
    single_part = formatted.where("is_whole")
    sorted_parts = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.mapInArrow(summarize, schema).union(
        sorted_parts.mapInArrow(summarize, schema)
    )


def _summarize_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns = parse_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_SUMMARY_SCHEMA.names, values))
