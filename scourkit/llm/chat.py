r"""Format conversations for training, and read them back.

A conversation is written as

    <|im_start|>user
    first text<|im_part|>second text<|im_end|>
    <|im_start|>assistant
    ...

Neighbouring turns of one role share a block and are set apart by
``<|im_part|>``. Inside a text ``<|`` becomes ``<\|`` (and ``<\|`` becomes
``<\\|``, and so on), so no text can hold a mark and every text can be
restored. A line feed inside a role is written ``<|nl|>``.

A null text or role counts as empty. Turns with the same number are ordered
by role, then text, and all are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, PART, LINE_FEED = "<|im_start|>", "<|im_end|>\n", "<|im_part|>", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``conversation``, ``formatted`` and
    ``loss_mask``, an array of ``(chars, loss)`` runs over the code points of
    ``formatted``. Only texts of role ``learn`` are under the mask."""
    filled = [F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((role, "role"), (text, "text"))]
    ordered = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), *filled))).alias("turns"))

    def piece(this: Column, i: Column) -> Column:
        joins = (i > 0) & (F.get("turns", i - 1)["role"] == this["role"])
        goes_on = F.coalesce(F.get("turns", i + 1)["role"] == this["role"], F.lit(False))
        opening = F.concat(F.lit(START), F.replace(escape(this["role"]), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"))
        return F.struct(
            F.when(joins, F.lit(PART)).otherwise(opening).alias("before"),
            escape(this["text"]).alias("text"),
            F.when(goes_on, F.lit("")).otherwise(F.lit(END)).alias("after"),
            (this["role"] == learn).alias("loss"),
        )

    def runs(p: Column) -> Column:
        ends = [F.struct(F.length(p[c]).alias("chars"), F.lit(False).alias("loss")) for c in ("before", "after")]
        return F.array(ends[0], F.struct(F.length(p["text"]).alias("chars"), p["loss"].alias("loss")), ends[1])

    pieces = ordered.select(conversation, F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        conversation,
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.flatten(F.transform("pieces", runs)).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``(role, text)`` structs."""

    def block(content: Column) -> Column:
        role = unescape(F.replace(F.substring_index(content, "\n", 1), F.lit(LINE_FEED), F.lit("\n")))
        body = F.regexp_replace(F.regexp_replace(content, r"^[^\n]*\n", ""), r"<\|im_end\|>\n\z", "")
        return F.transform(F.split(body, r"<\|im_part\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), block))


def read_loss_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, in order and without escapes."""
    begin = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(done: Column, run: Column) -> Column:
        text = unescape(F.substring(formatted, done["at"], run["chars"]))
        return F.struct((done["at"] + run["chars"]).alias("at"), F.when(run["loss"], F.array_append(done["texts"], text)).otherwise(done["texts"]).alias("texts"))

    return F.aggregate(loss_mask, begin, step, lambda done: done["texts"])
