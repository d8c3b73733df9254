"""Chat transcripts from event logs, rendered for training with a loss mask.

A log holds one event per row: a message, a piece of a streamed one (delta), an edit that replaces it or a
regeneration that starts it anew. Events are folded per message, so a conversation may be of any length.
Each message is rendered as ``<turn role>text</turn>`` with ``&`` and ``<`` escaped as character
references: no text can then hold a mark of the template, and unescaping gives it back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = re.compile(r"<turn ([^<>]*)>([^<]*)</turn>\n")


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: what each message of an event log came to.

    ``events(conv_id, message, seq, kind, role, text)``: ``message`` places a message in its
    conversation, ``seq`` orders its events. A ``message``, ``edit`` or ``regenerate`` event makes all
    earlier text void, then later texts are joined in order. The latest role given counts. Null texts are
    empty; events of any other kind count as ``delta``; events that are equal in all columns arrived
    twice and count once.
    """
    events = events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    row = F.struct("seq", F.when(F.col("kind").isin("message", "edit", "regenerate"), 1).otherwise(0).alias("anew"), "text")
    parts = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(row)).alias("parts"),
                                                     F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
    text = F.aggregate("parts", F.lit(""), lambda a, p: F.when(p["anew"] == 1, p["text"]).otherwise(F.concat(a, p["text"])))
    return parts.select("conv_id", "message", "role", text.alias("text"))


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def formatted(messages: DataFrame) -> DataFrame:
    """``(conv_id, message, formatted, loss_start, loss_length)`` of ``messages(conv_id, message, role, text)``.

    A conversation's training text is its rows' ``formatted``, joined in the order of ``message``. The
    loss mask covers the assistant's texts: ``loss_length`` characters from ``loss_start`` of the row.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit(">"), F.lit("&gt;"))
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit("<turn "), role, F.lit(">"))
    return messages.select("conv_id", "message", F.concat(head, text, F.lit("</turn>\n")).alias("formatted"), F.length(head).alias("loss_start"),
                           F.when(F.col("role") == "assistant", F.length(text)).otherwise(0).alias("loss_length"))


def unescaped(text: str) -> str:
    return text.replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&")


def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Checksums of conversations whose rows follow each other; only the current one's state is held."""
    current, state = None, None

    def closed() -> tuple:
        return (current, state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"])

    for batch in batches:
        out = []
        for conv_id, text, start, length in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_length"]):
            key = None if pd.isna(conv_id) else int(conv_id)
            if state is None or key != current:
                if state is not None:
                    out.append(closed())
                current, state = key, {"turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0}
            for role, body in TURN.findall(text):
                state["turns"] += 1
                state["all"].update(f"{unescaped(role)}\n{unescaped(body)}\n".encode("utf-8", "surrogatepass"))
            learnt = unescaped(text[start:start + length])
            state["loss_chars"] += len(learnt)
            state["loss"].update(learnt.encode("utf-8", "surrogatepass"))
            state["chars"] += len(text)
        yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64", "turns_sha256": object, "loss_sha256": object})
    if state is not None:
        yield pd.DataFrame([closed()], columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64", "turns_sha256": object, "loss_sha256": object})


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back: one row per conversation.

    Counts and SHA-256 digests of all turns and of the text under the loss mask. A digest must see a
    conversation in order, so its rows stream through one task, which keeps no more than the digest.
    """
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations of ``turns(conv_id, turn, role, text)``, then read the result back.

    Each row is one message event. Rows that share a turn number are separate messages, ordered by role
    and text.
    """
    copy = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    events = turns.select("conv_id", F.struct("turn", copy.alias("copy")).alias("message"), F.col("turn").alias("seq"),
                          F.lit("message").alias("kind"), "role", "text")
    return transcript_digests(formatted(final_messages(events)))
