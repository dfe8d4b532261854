r"""Chat conversations as training text with a loss mask, in Spark expressions only.

A conversation becomes blocks of one role each:

    <|turn|>user<|text|>first message<|text|>second message<|end|>

Adjacent turns of one role share a block; `<|text|>` keeps their texts apart, so nothing is lost.
Strings inside roles and texts that a trainer could take for control strings (`<|`, `<s>`, `</s>`,
`[INST]`, `[/INST]`, `<<SYS>>`, `<</SYS>>`) get a backslash after their first character, and one
more where there were backslashes already, so `parse_chat` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAIL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_TAIL}", "$1$2")


def format_chat(turns: DataFrame, train_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, formatted, segments): one row per conversation of `turns` (conv_id, turn, role, text).

    `segments` cuts `formatted` into consecutive pieces (piece, train); the loss mask is on where
    `train` is true, which is exactly on the texts of `train_roles`. Turns are put in order of
    turn, then role, then text, so ties and repeated rows always format alike; repeated rows stay.
    Null roles and texts count as empty, null turns come first, and rows with a null conv_id form one
    conversation. An empty table gives no rows; other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("t"))
    starts = F.expr("filter(sequence(1, size(t)), i -> i = 1 or element_at(t, greatest(i - 1, 1)).role != element_at(t, i).role)")
    blocks = F.expr("""
        transform(starts, (s, k) -> struct(
            element_at(t, s).role as role,
            transform(slice(t, s, coalesce(try_element_at(starts, k + 2), size(t) + 1) - s), x -> x.text) as texts))
    """)

    def pieces(block: Column) -> Column:
        piece = lambda p, train: F.struct(p.alias("piece"), train.alias("train"))
        head = F.concat(F.lit(TURN), escaped(block["role"]))
        texts = F.flatten(F.transform(block["texts"], lambda x: F.array(piece(F.lit(TEXT), F.lit(False)), piece(escaped(x), block["role"].isin(*train_roles)))))
        return F.concat(F.array(piece(head, F.lit(False))), texts, F.array(piece(F.lit(END), F.lit(False))))

    merged = collected.withColumn("starts", starts).select("conv_id", blocks.alias("blocks"))
    segments = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.piece", "").alias("formatted"), "segments")


def _rest(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def parse_chat(formatted: str | Column) -> Column:
    """The turns (role, text) that `format_chat` was given, read back from its text."""
    blocks = _rest(F.split(formatted, r"<\|turn\|>"))

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.length(block) - len(END)), r"<\|text\|>")
        return F.transform(_rest(parts), lambda x: F.struct(unescaped(parts[0]).alias("role"), unescaped(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatter's output.

    turns_sha256 covers role, newline, text, newline of every turn; loss_chars and loss_sha256 the
    original text under the loss mask.
    """
    read = format_chat(turns).withColumn("turns", parse_chat("formatted"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["train"]), lambda s: unescaped(s["piece"])), "")
    return read.withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
