"""Conversations as training text: every assistant turn is an example after all turns before it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import ship_package

#: A turn is ``<turn ROLE>``, a line break, the text, ``</turn>`` and a line break.
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>\n((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash before ``\\``, ``<`` and ``>``, so that no text can hold a mark of the template."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<>])", r"\\$1")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def placed_turns(turns: DataFrame) -> DataFrame:
    """Format each turn and find where it begins and ends in its conversation's text (code points)."""
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))
    parts = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    parts = parts.withColumn("formatted", F.concat("head", "body", F.lit("</turn>\n")))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.length("formatted").cast("long")).over(so_far))
    start = F.col("end") - F.length("formatted")
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    loss = start + F.length("head")
    return placed.select(
        "conv_id", "turn", "formatted", start.alias("start"), trained.alias("is_example"),
        F.when(trained, loss).alias("loss_start"), F.when(trained, loss + F.length("body")).alias("loss_end"),
    )


def reply_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into one training example for each assistant turn, after all turns before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. An example has ``conv_id`` and ``turn`` of
    its reply, ``turns`` (the formatted turns from the first to the reply), ``start`` (where the reply's turn
    begins in their text, in code points), and ``loss_start`` and ``loss_end``, between which lies the reply:
    only this is trained on. A conversation that does not end with a reply gives one more row with all its turns,
    where ``is_example`` is false and nothing is trained on.

    The size grows with the square of a conversation's number of turns. A NULL text or role counts as empty.
    Rows that share a turn number follow each other by role and text. Rows with a NULL ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    in_order = Window.partitionBy("conv_id").orderBy("start")
    so_far = F.collect_list("formatted").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    is_last = F.lead("start").over(in_order).isNull()
    expanded = placed_turns(turns).withColumns({"turns": so_far, "is_last": is_last}).filter("is_example OR is_last")
    return expanded.select("conv_id", "turn", "turns", "start", "is_example", "loss_start", "loss_end")


def example_texts(examples: DataFrame, unanswered: bool = False) -> DataFrame:
    """Each example as one ``text``, with its loss range.

    With ``unanswered``, also the texts of conversations that do not end with a reply; their range is NULL.
    """
    kept = examples if unanswered else examples.filter("is_example")
    return kept.select("conv_id", "turn", "start", F.array_join("turns", "").alias("text"), "loss_start", "loss_end")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read the examples of each conversation back into turns and replies, and digest both.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break for each
    turn), ``loss_chars`` and ``loss_sha256`` of all text under the loss mask, and ``formatted_chars``.
    Each example has to continue the one before it; otherwise the query fails. A task keeps running
    digests and one example.
    """
    ship_package(turns.sparkSession)
    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    types = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in fields.split(", ")])

    def row(conv: int | None, n: int, whole, chars: int, loss, text: str) -> dict:
        values = (conv, n, whole.hexdigest(), chars, loss.hexdigest(), len(text))
        return dict(zip(types.names, values))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(batch[c] for c in ("conv_id", "text", "loss_start", "loss_end"))):
                conv, text, start, end = conv.as_py(), text.as_py(), start.as_py(), end.as_py()
                if state is None or state[0] != conv:
                    if state:
                        done.append(row(*state))
                    state = [conv, 0, sha256(), 0, sha256(), ""]
                at = len(state[5])
                if not text.startswith(state[5]):
                    raise ValueError(f"an example of conversation {conv} lacks the turns before it")
                while at < len(text):
                    turn = TURN.match(text, at)
                    role, said = map(unescape, turn.groups())
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                    at = turn.end()
                if start is not None:
                    reply = unescape(text[start:end])
                    state[3] += len(reply)
                    state[4].update(reply.encode())
                state[5] = text
            yield pa.RecordBatch.from_pylist(done, types)
        if state:
            yield pa.RecordBatch.from_pylist([row(*state)], types)

    texts = example_texts(reply_examples(turns.withColumn("conv_id", F.col("conv_id").cast("long"))), unanswered=True)
    return texts.sortWithinPartitions("conv_id", "start").mapInArrow(read, fields)
