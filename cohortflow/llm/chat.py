"""Chat examples by prefix-target expansion.

A conversation is written once as a transcript. Each assistant turn is an example of its own:
the transcript up to that turn is its context, and only the reply carries loss. An example is
therefore two numbers, the length of its context and that of its reply, and texts are cut out
when they are asked for, so a conversation of a thousand turns isn't stored a thousand times.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import let, running_sums

CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    r"""``text`` without ``<`` and ``>``, so that it can't hold a turn mark.

    A backslash becomes ``\b``, ``<`` becomes ``\l`` and ``>`` becomes ``\g``.
    """
    for mark, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given. Backslashes come last: until then each one
    starts a code."""
    for mark, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def transcripts(turns: DataFrame) -> DataFrame:
    r"""One row per conversation: ``conv_id, transcript, replies``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. Each turn is written
    as ``<turn role>text</turn>\n``. ``replies`` lists the assistant turns as
    ``(turn, context_chars, reply_chars)``, where ``turn`` counts from 0. Rows come by ``turn``,
    null first, equal ones by role and text; repeated rows are turns of their own. A null role or
    text is an empty one, and rows without a ``conv_id`` are one conversation.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    parts = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">")).alias("open"),
        escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("trained"))).alias("parts"))
    ends = running_sums(F.transform(
        "parts", lambda p: F.length(p["open"]) + F.length(p["text"]) + F.lit(len(CLOSE))))
    replies = let(ends, lambda end: F.transform("parts", lambda p, i: F.struct(
        i.alias("turn"), (F.get(end, i) - len(CLOSE) - F.length(p["text"])).alias("context_chars"),
        F.length(p["text"]).alias("reply_chars"), p["trained"].alias("trained"))))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["open"], p["text"], F.lit(CLOSE))), "").alias("transcript"),
        F.transform(F.filter(replies, lambda r: r["trained"]), lambda r: r.dropFields("trained")).alias("replies"))


def expand(written: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, turn, context, reply``, both as they stand in the
    transcript. A query that doesn't read ``context`` doesn't cut it out either."""
    one = written.select("conv_id", "transcript", F.explode("replies").alias("r"))
    return one.select(
        "conv_id", "r.turn",
        F.substring("transcript", F.lit(1), F.col("r.context_chars")).alias("context"),
        F.substring("transcript", F.col("r.context_chars") + 1, F.col("r.reply_chars")).alias("reply"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript as ``array<struct<role, text>>``, unescaped."""
    parts = F.filter(F.split(transcript, CLOSE), lambda p: p != "")
    return F.transform(parts, lambda p: let(F.locate(">", p), lambda at: F.struct(
        unescape(F.substring(p, F.lit(7), at - 7)).alias("role"),
        unescape(F.substring(p, at + 1, F.length(p))).alias("text"))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples: the number of turns and a digest
    of them, the characters that carry loss and a digest of those, and the transcript's length."""
    written = transcripts(turns)
    replies = expand(written).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", unescape(F.col("reply")).alias("text")))).alias("r"))
    loss = replies.select(F.col("conv_id").alias("_conv"), F.array_join(F.col("r.text"), "").alias("loss"))
    read = written.select("conv_id", "transcript", read_turns(F.col("transcript")).alias("turns"))
    text = F.coalesce("loss", F.lit(""))
    return read.join(loss, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length(text).cast("long").alias("loss_chars"), F.sha2(text, 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"))
