"""Format conversations for training, with a loss mask, and read them back.

The template marks where a turn starts, where its role ends, where the next
text of the same role begins, and where the turn ends.  Marks that occur in a
role or text are escaped, so that what is formatted can always be read back.

Everything here builds Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up every ``<|``; a backslash is added even where some are there already."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take the added backslashes out again."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _merge(turns: Column) -> Column:
    """Join neighbouring turns of one role into one with several texts."""

    def add(merged: Column, turn: Column) -> Column:
        last = F.get(merged, F.size(merged) - 1)
        own = F.array(turn["text"])
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], own).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), own.alias("texts"))
        return F.when(
            last["role"] == turn["role"], F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(longer))
        ).otherwise(F.concat(merged, F.array(fresh)))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def _pieces(turn: Column) -> Column:
    """A merged turn as pieces of output, each with whether the loss counts it."""
    learned = turn["role"] == LEARNED_ROLE

    def piece(text: Column, counts: Column) -> Column:
        return F.struct(text.alias("text"), counts.alias("learned"))

    no = F.lit(False)
    texts = F.transform(
        turn["texts"],
        lambda text, n: F.array(piece(F.when(n > 0, NEXT).otherwise(""), no), piece(text, learned)),
    )
    head = F.array(piece(F.concat(F.lit(START), turn["role"], F.lit(ROLE_END)), no))
    return F.concat(head, F.flatten(texts), F.array(piece(F.lit(END), no)))


def _loss_spans(pieces: Column) -> Column:
    """Start (from 0) and length of every piece that the loss counts."""
    empty = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )

    def add(state: Column, piece: Column) -> Column:
        length = F.char_length(piece["text"])
        span = F.struct(state["at"].alias("start"), length.alias("length"))
        spans = F.when(piece["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + length).alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, empty, add, lambda state: state["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from rows of ``conv_id, turn, role, text``.

    Turns follow ``turn``, then role and text where it repeats; null turns come
    first.  Null roles and texts count as empty, repeated rows are repeated
    turns, and a null ``conv_id`` is a conversation of its own.  The loss
    counts the assistant's texts.  Other columns are ignored.
    """
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select("conv_id", F.flatten(F.transform(_merge(F.col("turns")), _pieces)).alias("pieces"))
    formatted = F.array_join(F.transform("pieces", lambda p: p["text"]), "")
    return chats.select("conv_id", formatted.alias("formatted"), _loss_spans(F.col("pieces")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation: an array of role and text."""

    def turns_of(block: Column) -> Column:
        role = unescape(F.substring_index(block, ROLE_END, 1))
        texts = F.split(F.substring_index(block, ROLE_END, -1), NEXT.replace("|", r"\|"))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, (END + START).replace("|", r"\|"))
    inner = F.transform(blocks, lambda b: F.replace(F.replace(b, F.lit(START)), F.lit(END)))
    return F.flatten(F.transform(inner, turns_of))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss counts, as it was before escaping."""
    texts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(texts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the output."""
    chats = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
