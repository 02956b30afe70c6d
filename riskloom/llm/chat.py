"""Conversations rebuilt from their event logs and formatted for training.

A chat service logs what happens to each message: streamed deltas add text, an edit puts new text
in place of the old, and a regeneration starts the message anew.  The log is grouped by message
and folded in the order of its sequence numbers, then the messages of a conversation are rendered
with a template.  Everything runs as built-in Spark functions.

Template: ``<s>role<m>text</s>`` for each message.  Where a text or role has one of these control
strings, a backslash goes after its ``<``; one more is added where there are backslashes already,
so that ``unescape`` gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
LEARNED_ROLE = "assistant"  # the loss mask covers the texts of this role


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*/?[sm]>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?[sm]>)", "<$1")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """Fold ``events`` (conv_id, message, seq, kind, role, text) into final messages: conv_id, message, role, text.

    ``message`` is the place of a message in its conversation, ``seq`` orders a message's events.  A
    null text is empty, and an unknown or null kind counts as a delta.  The role is that of the first
    event; null is empty.  A conversation's messages are folded separately, so a long one is shared out.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    # what comes before the last edit or regeneration is gone
    starts = F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i + 1).otherwise(1))
    kept = F.slice("log", F.array_max(starts), F.size("log"))
    text = F.array_join(F.transform(kept, lambda e: F.when(e["kind"] == REGENERATE, "").otherwise(e["text"])), "")
    return log.select("conv_id", "message", F.col("log")[0]["role"].alias("role"), text.alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Render ``messages`` (conv_id, message, role, text): conv_id, segments, formatted.

    ``segments`` are pieces of text with a flag ``loss``, true where the model learns to write; joined
    they are ``formatted``.  Messages with the same place are ordered by role and text.
    """
    rendered = F.array(
        F.struct(F.concat(F.lit("<s>"), escape(F.col("role")), F.lit("<m>")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("loss")),
        F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("loss")))
    turns = messages.select("conv_id", F.struct("message", "role", "text").alias("place"), rendered.alias("segments"))
    sorted_turns = F.array_sort(F.collect_list(F.struct("place", "segments")))
    return (turns.groupBy("conv_id").agg(F.flatten(F.transform(sorted_turns, lambda t: t["segments"])).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    rows = F.split(formatted, "</s>", -1)
    return F.transform(F.slice(rows, 1, F.size(rows) - 1), lambda row: F.struct(
        unescape(F.substring_index(F.substr(row, F.lit(4)), "<m>", 1)).alias("role"),
        unescape(F.substring_index(row, "<m>", -1)).alias("text")))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log, read them back, and give sizes and digests of what was read."""
    formatted = format_conversations(rebuild_messages(events)).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"),
                             learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
