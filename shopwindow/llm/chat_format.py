"""Conversations as training text: one string per conversation, with the parts to learn from.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>``; adjacent turns of one role share
a block, with ``<|im_next|>`` between their texts.  Control strings inside texts and roles,
of this and of other common templates, get a backslash after their first character, and one
more if they have some already, so that unescaping restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# what starts a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>
CONTROL_REST = r"(\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, r"$1$2$3")


def format_conversations(turns: DataFrame, learn_role: str = "assistant", id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, segments, formatted) per conversation; ``segments`` are (text, loss) in order.

    ``formatted`` is the segments' texts joined; ``loss`` marks the texts of ``learn_role``,
    without any template string.  Turns are ordered by number, then role and text, so repeated
    turn numbers give one defined result; a NULL role or text is empty, a NULL turn comes
    first, rows of a NULL id form one conversation, and other columns are ignored.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    talks = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # blocks of one role: where each starts, then the slice up to the next start
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    talks = talks.withColumn("starts", starts)
    upto = lambda k: F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
    blocks = F.transform("starts", lambda s, k: F.slice("turns", s, upto(k) - s))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    fixed = lambda text: piece(text, F.lit(False))
    said = lambda t: piece(escape(t["text"]), t["role"] == learn_role)
    body = lambda block: F.flatten(F.transform(block, lambda t, i: F.when(i == 0, F.array(said(t))).otherwise(
        F.array(fixed(F.lit(NEXT)), said(t)))))
    whole = lambda block: F.concat(
        F.array(fixed(F.concat(F.lit(START), escape(block[0]["role"]), F.lit(SEP)))), body(block), F.array(fixed(F.lit(END))))
    return (talks.select("id", F.flatten(F.transform(blocks, whole)).alias("segments"))
            .select(F.col("id").alias(id_col), "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def parse_conversation(formatted: Column) -> Column:
    """The turns in a formatted string: an array of (role, text), exactly as they were given."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, quoted(START)), lambda b: b != "")
    role = lambda b: F.substring_index(b, SEP, 1)
    body = lambda b: F.substring_index(F.substring_index(b, SEP, -1), END, 1)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(body(b), quoted(NEXT)), lambda t: F.struct(unescape(role(b)).alias("role"), unescape(t).alias("text")))))
