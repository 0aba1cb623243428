r"""Rebuild conversations from event logs and render them for training.

A log holds streamed deltas, edits and regenerations of messages. They are folded into final
messages by conversation and message, put in order and rendered with a template whose control
strings cannot appear inside a text: each gets a backslash after its first character, one more if
it has some already, so the texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: What is escaped inside texts: this template's marks, and common ones that tokenizers know.
CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
ESCAPE, UNESCAPE = rf"([<\[])(\\*){CONTROL}", rf"([<\[])\\(\\*){CONTROL}"
LEARNED_ROLE = "assistant"

#: Kinds of events: `message` starts a message with its text, `delta` adds to it, `edit` replaces
#: what is there, `regenerate` discards it for a new attempt.
KINDS = ("message", "delta", "edit", "regenerate")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log of (conversation, message, sequence, kind, role, text).

    Returns conversation, message, `position` (its first sequence number), role and text. Events of
    equal sequence apply in the order of `KINDS`, then of their text. Null text is empty; an unknown
    or null kind counts as a delta; the role is that of the first event that has one.
    """
    order = F.coalesce(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")), F.lit(2))
    order = F.when(order == 0, 2).otherwise(order)
    event = F.struct(F.col("sequence").alias("sequence"), order.alias("kind"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").alias("role"))
    log = events.groupBy("conversation", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != 2, i).otherwise(0)))
    log = log.withColumn("restart", restart)
    live = F.filter("log", lambda _, i: i >= F.col("restart"))
    return log.select(
        "conversation", "message", F.col("log")[0]["sequence"].alias("position"),
        F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(role: Column, text: Column) -> Column:
    """A message in the template, with its role and text escaped."""
    role = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    escaped = [F.regexp_replace(x, ESCAPE, r"$1\\$2") for x in (role, F.coalesce(text, F.lit("")))]
    return F.concat(F.lit(BEGIN), escaped[0], F.lit("\n"), escaped[1], F.lit(END + "\n"))


_MESSAGE = re.compile(re.escape(BEGIN) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
_UNESCAPE = re.compile(UNESCAPE)


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of rendered messages."""
    for role, text in _MESSAGE.findall(formatted):
        role, text = (_UNESCAPE.sub(r"\1\2", x) for x in (role, text))
        yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), text


def render_log(events: DataFrame) -> DataFrame:
    """Fold a log and render it: one row per message, to be joined in order of position, message.

    `learned` marks the messages whose text is trained on.
    """
    return fold_events(events).select("conversation", "position", "message", render(F.col("role"), F.col("text")).alias("formatted"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))


def summarize(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back and give one row of counts and digests for each.

    A conversation is read as a stream of its messages in order, so its length doesn't matter for
    memory. Returns conversation, n_turns, turns_sha256 (role, line end, text, line end by turn),
    loss_chars and loss_sha256 (of all learned text) and formatted_chars.
    """
    kind = rendered.schema["conversation"].dataType.simpleString()
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []
        for batch in batches:
            types = pa.schema(zip(names, [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True))
            for conversation, formatted, learned in zip(*(batch.column(c).to_pylist() for c in ("conversation", "formatted", "learned")), strict=True):
                if current is None or current[0] != conversation:
                    out += [current] if current else []
                    current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[5] += len(formatted)
                for role, text in read_back(formatted):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                    if learned:
                        current[3] += len(text)
                        current[4].update(text.encode())
            if out:
                yield _summary(out, types)
                out = []
        if current:
            yield _summary([current], types)

    rows = rendered.repartition("conversation").sortWithinPartitions("conversation", "position", "message")
    return rows.select("conversation", "formatted", "learned").mapInArrow(run, f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _summary(done: list[list], types: pa.Schema) -> pa.RecordBatch:
    rows = [[c, n, turns.hexdigest(), chars, loss.hexdigest(), size] for c, n, turns, chars, loss, size in done]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types.types, strict=True)], schema=types)


def table_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as a log.

    Each row is one message; rows that share a turn follow each other by role and text.
    """
    turn = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return conversations.select(F.col("conv_id").alias("conversation"), F.struct("turn", turn.alias("copy")).alias("message"), F.col("turn").alias("sequence"), F.lit("message").alias("kind"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of turns and describe what the formatted text holds, by conversation."""
    return summarize(render_log(table_events(conversations))).withColumnRenamed("conversation", "conv_id")
