"""Chat formatting: one training string per conversation, with its loss mask, by expressions only.

Layout: ``<|turn|>role<|text|>text<|text|>next text of the same role<|end|>``, once for each run of
turns of one role. Control strings inside roles and texts get a backslash, one more than they
have, so the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What follows "<" or "[" in control strings of this and other common templates.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Break up control strings: after this, none of them occurs in the text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format conversations: conv_id, formatted, segments.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. ``segments`` is
    ``formatted`` cut into consecutive pieces, array<struct<text, loss>>: a model learns from the
    pieces with ``loss``, which are the texts of ``learned_role``.

    Rows are ordered by turn, null first, and rows that share a turn by role and text; repeated
    rows stay. Null roles and texts count as empty, and rows without a conv_id are one
    conversation.
    """
    def piece(turn: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), escape(turn["role"]),
                           F.lit(TEXT))
        return F.array(_segment(F.when(goes_on, TEXT).otherwise(opening), F.lit(False)),
                       _segment(escape(turn["text"]), turn["role"] == learned_role))

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
            .select("conv_id", F.concat(F.flatten(F.transform("turns", piece)),
                                        F.array(_segment(F.lit(END), F.lit(False))))
                    .alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, array<struct<role, text>>."""
    def turns(block: Column) -> Column:
        parts = F.split(F.substring_index(block, END, 1), r"<\|text\|>", -1)
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda text: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, in order and as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]),
                                    lambda x: unescape(x["text"])), "")
