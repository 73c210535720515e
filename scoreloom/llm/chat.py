"""Formatting of conversations as training text, and reading them back.

One conversation becomes one text:

    <|role|>user<|text|>Hello.<|next|>Are you there?<|end|><|role|>assistant<|text|>Yes.<|end|>

Adjacent turns of the same role share a header, with ``<|next|>`` between their
texts. Control strings of this and other common templates inside a text are
escaped with a tilde after their first character, which can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"

# A control string: its first character, tildes added so far, and the rest. Covers
# "<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>" and "<</SYS>>".
CONTROL = r"(<)(~*)(\||/?s>|</?SYS>>)|(\[)(~*)(/?INST\])"
ESCAPED = r"(<)~(~*)(\||/?s>|</?SYS>>)|(\[)~(~*)(/?INST\])"

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "$1$4~$2$5$3$6")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$4$2$5$3$6")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text per conversation from ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``loss_spans``: start (from 1) and length
    of each trained turn's text within it. Turns are ordered by turn, role and
    text, nulls first; a null role or text counts as empty. Turns without
    conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def merge(blocks, item):
        """Add a turn to the last block if the role is the same, else open a block."""
        last = F.element_at(blocks, -1)
        joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(item["text"])).alias("texts"))
        opened = F.struct(item["role"].alias("role"), F.array(item["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & F.coalesce(F.get(blocks, F.size(blocks) - 1)["role"] == item["role"], F.lit(False))
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(joined))).otherwise(
            F.concat(blocks, F.array(opened)))

    no_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    blocks = ordered.select("conv_id", F.aggregate("turns", no_blocks, merge).alias("blocks"))

    # Pieces in reading order; those of trained texts are marked.
    def pieces(block):
        header = F.struct(F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT)).alias("piece"),
                          F.lit(False).alias("trained"))
        texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            F.struct(F.when(i > 0, NEXT).otherwise("").alias("piece"), F.lit(False).alias("trained")),
            F.struct(escape(text).alias("piece"), (block["role"] == TRAINED_ROLE).alias("trained")))))
        return F.concat(F.array(header), texts, F.array(
            F.struct(F.lit(END).alias("piece"), F.lit(False).alias("trained"))))

    written = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))

    def measure(state, piece):
        length = F.char_length(piece["piece"])
        span = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        return F.struct((state["at"] + length).alias("at"), F.when(
            piece["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return written.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"),
                          F.aggregate("pieces", nothing, measure, lambda state: state["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) in order, as array, from a formatted conversation."""
    def turns(block):
        parts = F.split(block, r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|next\|>"),
                           lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda block: block != "")
    return F.flatten(F.transform(blocks, lambda block: turns(F.regexp_replace(block, r"<\|end\|>$", ""))))


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(
        spans, lambda span: unescape(F.substring(formatted, span["start"], span["length"]))), "")


def summarise(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back.

    Number of turns, digest of roles and texts, and length and digest of the
    trained text.
    """
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
