"""Chat conversations as training examples, one for every assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as <|role|>text</s>.  No role can form the end mark, and in texts it is escaped.
OPEN, CLOSE, END = "<|", "|>", "</s>"
#: Control strings of this and other common chat templates: <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\])|\|(?=>))"


def escape(text: Column) -> Column:
    """Break control strings inside a text with a backslash; backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, example, context, target): one row per assistant turn.

    ``context`` holds all turns before the reply and opens the reply, ``target`` is the reply
    with its end mark: only its text is trainable.  Turns after the last reply come as one more
    example whose target is null, so that the last example of a conversation always holds it
    whole.  A null text or role is empty; turns of equal number are ordered by role and text; rows
    without a conversation id form one conversation.
    """
    blank = F.lit("")
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), blank).alias("role"), F.coalesce(F.col(text).cast("string"), blank).alias("text"))
    whole = turns.groupBy(F.col(conv).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(CLOSE))
    body = lambda t: F.concat(escape(t["text"]), F.lit(END))
    whole = whole.select("conv_id", F.transform("turns", lambda t: F.struct((t["role"] == "assistant").alias("reply"), head(t).alias("head"), body(t).alias("body"))).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i.cast("int"))["reply"] | (i == last))
    rows = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    reply = F.element_at("turns", F.col("end").cast("int"))
    written = lambda part: F.array_join(F.transform(part, lambda t: F.concat(t["head"], t["body"])), "")
    before = written(F.slice("turns", F.lit(1), F.col("end") - 1))
    return rows.select(
        "conv_id", "example",
        F.concat(before, reply["head"], F.when(reply["reply"], "").otherwise(reply["body"])).alias("context"),
        F.when(reply["reply"], reply["body"]).alias("target"),
    )


def read_turns(formatted: Column) -> Column:
    """Formatted text back to an array of (role, text)."""
    turns = F.filter(F.split(formatted, END), lambda part: part != "")
    cut = lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(OPEN) + 1, 2**31 - 1), CLOSE, 1)).alias("role"),
        unescape(F.substring(part, F.locate(CLOSE, part) + len(CLOSE), F.length(part))).alias("text"),
    )
    return F.transform(turns, cut)


def digest_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold once they are read back: turns and trainable text."""
    parts = examples.groupBy("conv_id").agg(
        F.max_by(F.concat("context", F.coalesce("target", F.lit(""))), "example").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", "target")))).alias("targets"),
        F.sum(F.length("context") + F.coalesce(F.length("target"), F.lit(0))).alias("formatted_chars"),
    )
    loss = F.array_join(F.transform("targets", lambda t: unescape(F.substring(t["target"], F.lit(1), F.length(t["target"]) - len(END)))), "")
    read = parts.select("conv_id", read_turns(F.col("whole")).alias("turns"), loss.alias("loss"), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
