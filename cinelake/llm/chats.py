"""Conversations rebuilt from a log of events, and written as training texts.

A chat service logs what happened: pieces of a streamed answer, edits, restarts. The
log of a conversation, in order, gives its final messages; these are rendered with
marks for each turn and a mask of what the model should learn to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is ``PROMPT`` or ``ANSWER``, the role, a line break, the text and ``END``.
PROMPT, ANSWER, END = "[INST]", "[/INST]", "</s>"
#: Control strings with any number of backslashes behind their first character.
ESCAPED = r"([\[<])(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    """Break up control strings: one more backslash behind their first character."""
    return F.regexp_replace(text, ESCAPED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, ESCAPED.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text`` as the events leave them.

    ``events`` has ``conv_id, seq, message, kind, role, text``. In order of ``seq``, a
    ``delta`` adds its text to the message, an ``edit`` replaces the message by its text and
    ``regenerate`` clears it; the last role given counts. Null texts are empty. A message
    of which only empty text is left stays as an empty message. Events that tie on ``seq`` follow
    by kind and text.
    """
    log = Window.partitionBy("conv_id", "message").orderBy("seq", "kind", "text")
    rest = log.rowsBetween(1, Window.unboundedFollowing)
    restarts = F.col("kind").isin("edit", "regenerate")
    kept = events.withColumn("at", F.row_number().over(log)).withColumn("dropped", F.coalesce(F.max(restarts).over(rest), F.lit(False)))
    text = F.when(~F.col("dropped") & (F.col("kind") != "regenerate"), F.coalesce("text", F.lit(""))).otherwise("")
    pieces = F.array_sort(F.collect_list(F.struct("at", text.alias("text"))))
    return kept.groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).alias("role"), F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text")
    )


def formatted_chats(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss``: each conversation's training text, and the spans to learn.

    ``messages`` has ``conv_id, message, role, text`` and is read in order of ``message``.
    ``loss`` holds ``start`` and ``end`` (code points, end exclusive) of each text of role
    ``learned``, in order. Texts may hold the control strings; :func:`turns_of` gives back what was
    put in. A null role is an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.when(role == learned, ANSWER).otherwise(PROMPT), F.url_encode(role), F.lit("\n"))
    turns = messages.select("conv_id", "message", (role == learned).alias("learned"), head.alias("head"), text.alias("body"))
    order = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(order), F.lit(0)) + F.length("head"))
    turn = F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"))
    span = F.when(F.col("learned"), F.struct("start", (F.col("start") + F.length("body")).alias("end")))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["turn"]), "").alias("formatted"), F.array_sort(F.collect_list(span)).alias("loss")
    )


def turns_of(formatted: Column) -> Column:
    """Array of ``role, text`` read back from a formatted conversation."""
    ended = F.split(formatted, END)
    return F.transform(
        F.slice(ended, 1, F.size(ended) - 1),
        lambda turn: F.struct(
            F.url_decode(F.regexp_extract(turn, r"^\[/?INST\]([^\n]*)\n", 1)).alias("role"), unescape(F.regexp_replace(turn, r"^\[/?INST\][^\n]*\n", "")).alias("text")
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, with control strings restored."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
