"""Render conversations as training text and prove that they can be read back.

Each turn is written as ``<s>[INST] role [/INST]text</s>``.  The text is then parsed by the same
grammar and compared with the source.  If a role or text holds one of the control strings, the
parse differs; the conversation is rendered again with a backslash inside each such string, which
the parser takes out, and compared once more.  A conversation that still differs is an error.

Turns are ordered by ``turn``, then role and text; turns without a number come first and repeated
rows stay.  Missing roles and texts are empty.  Rows without a ``conv_id`` form one conversation.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import once, running_totals

OPEN, HEAD_END, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
CONTROL = r"(</?s>|\[/?INST\])"
CONTROLS_IN_TURN = 4


def escape(text: Column) -> Column:
    """Add a backslash inside every control string, however many it has already."""
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", "$1$2")


def render(turns: Column) -> Column:
    """One string for an array of ``(role, text)``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t.role, F.lit(HEAD_END), t.text, F.lit(CLOSE))), "")


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as ``(role, text, start, length)`` with the place of the
    text in the string; null if the control strings don't alternate as the grammar wants."""
    parts = F.split(formatted, CLOSE)
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part, before):
        head = F.length(F.substring_index(part, HEAD_END, 1))
        start = head + len(HEAD_END)
        return F.struct(
            unescape(F.substring(part, F.lit(len(OPEN) + 1), head - len(OPEN))).alias("role"),
            unescape(F.substring(part, start + 1, F.length(part))).alias("text"),
            (before + start).alias("start"), (F.length(part) - start).alias("length"))

    fits = F.regexp_count(formatted, F.lit(CONTROL)) == CONTROLS_IN_TURN * F.size(parts)
    return F.when(fits, once(parts, lambda p: F.zip_with(p, running_totals(F.transform(p, lambda part: F.length(part) + len(CLOSE))), turn)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, turns``: the training text of each conversation, and its turns as read
    back from it.  The loss mask covers the ``start`` and ``length`` of the assistant's turns."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    said = lambda turns: F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    escaped = F.transform("source", lambda t: F.struct(escape(t.role).alias("role"), escape(t.text).alias("text")))
    out = rows.groupBy("conv_id").agg(source.alias("source"))
    out = out.withColumn("plain", render(F.col("source")))
    out = out.withColumn("formatted", F.when(said(parse(F.col("plain"))).eqNullSafe(F.col("source")), F.col("plain")).otherwise(render(escaped)))
    out = out.withColumn("turns", parse(F.col("formatted")))
    checked = F.when(said(F.col("turns")).eqNullSafe(F.col("source")), F.col("turns")).otherwise(
        F.raise_error(F.lit("a conversation can't be read back from its training text")))
    return out.select("conv_id", "formatted", checked.alias("turns"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the training texts hold: turns, the text under the loss mask and lengths."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    masked = F.filter("turns", lambda t: t.role == "assistant")
    learned = F.array_join(F.transform(masked, lambda t: t.text), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
