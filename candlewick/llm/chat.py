"""Formatting conversations for training, with Spark expressions only.

A conversation's rows become an array of turns in order; neighbouring turns of one role are
merged into a block, and the blocks are joined with marks::

    <turn>ROLE<:>TEXT<+>TEXT</turn>

Every mark begins with ``<``, which never occurs in an escaped text, so no text can imitate one
and the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, AND, CLOSE = "<turn>", "<:>", "<+>", "</turn>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&a;")), F.lit("<"), F.lit("&l;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&l;"), F.lit("<")), F.lit("&a;"), F.lit("&"))


def _merged(turns: Column) -> Column:
    """Blocks of neighbouring turns with the same role: its name and its texts, escaped."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        joined = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return (F.when((F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"]),
                       F.array_append(F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0))), joined))
                .otherwise(F.array_append(blocks, new)))

    return F.aggregate(turns, F.lit(None).cast("array<struct<role:string,texts:array<string>>>"),
                       lambda b, t: add(F.coalesce(b, F.array().cast(
                           "array<struct<role:string,texts:array<string>>>")), t))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learned: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``loss`` lists where the texts of role ``learned`` lie in ``formatted``, as ``start`` and
    ``length`` in characters.  Turns with equal or no position are ordered by role and text; a
    null role or text counts as empty, and rows without an id form one conversation.
    """
    def clean(column: str) -> Column:
        return escaped(F.coalesce(F.col(column).cast("string"), F.lit("")))

    ordered = F.array_sort(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), clean(role_col).alias("role"), clean(text_col).alias("text"))))
    blocks = turns.groupBy(id_col).agg(ordered.alias("_turns")).withColumn("_blocks", _merged(F.col("_turns")))
    formatted = F.array_join(F.transform("_blocks", lambda b: F.concat(
        F.lit(OPEN), b["role"], F.lit(SAYS), F.array_join(b["texts"], AND), F.lit(CLOSE))), "")
    return blocks.select(id_col, formatted.alias("formatted"),
                         _places(F.col("_blocks"), learned).alias("loss"))


def _places(blocks: Column, learned: str) -> Column:
    """Start and length of every text of the learned role in the formatted conversation."""
    state = "struct<at:int,found:array<struct<start:int,length:int>>>"

    def text(s: Column, t: Column, keep: Column) -> Column:
        place = F.struct(s["at"].alias("start"), F.length(t).alias("length"))
        return F.struct((s["at"] + F.length(t) + len(AND)).alias("at"),
                        F.when(keep, F.array_append(s["found"], place)).otherwise(s["found"]).alias("found"))

    def block(s: Column, b: Column) -> Column:
        begin = F.struct((s["at"] + len(OPEN) + F.length(b["role"]) + len(SAYS)).alias("at"),
                         s["found"].alias("found")).cast(state)
        end = F.aggregate(b["texts"], begin, lambda u, t: text(u, t, b["role"] == learned).cast(state))
        return F.struct((end["at"] - len(AND) + len(CLOSE)).alias("at"), end["found"].alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state)
    return F.aggregate(blocks, start, lambda s, b: block(s, b).cast(state), lambda s: s["found"])


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring_index(b, SAYS, -1), r"<\+>"), lambda t: F.struct(
            unescaped(F.substring(F.substring_index(b, SAYS, 1), len(OPEN) + 1, 1 << 30)).alias("role"),
            unescaped(t).alias("text")))))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda p: unescaped(
        F.substring(formatted, p["start"] + 1, p["length"]))), "")
