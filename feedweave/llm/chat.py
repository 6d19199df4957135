"""Turn conversations into training strings with a loss mask, and read them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Double the bar after each `<`, so that no text can hold a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) from rows of (conv_id, turn, role, text).

    The turns of a conversation are sorted by turn (null first), then role and text.
    Adjacent turns of one role merge into a block: start mark, role, then each text
    after a separator, end mark.  loss_spans holds offset and length, in code points
    of `formatted`, of each text of the trained role.  Null roles and texts count as
    empty; repeated rows are turns of their own; a null conv_id is one conversation.
    """
    struct = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(struct)).alias("turns"))
    starts = F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role != turns[greatest(i - 1, 0)].role)")
    blocks = F.expr(
        "transform(starts, (s, k) -> struct(turns[s].role as role, transform(slice(turns, s + 1,"
        " coalesce(get(starts, k + 1), size(turns)) - s), t -> t.text) as texts))"
    )
    pieces = F.flatten(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.array(_piece(F.concat(F.lit(START), escape(b.role)), F.lit(False))),
                F.flatten(F.transform(b.texts, lambda t: F.array(_piece(F.lit(SEP), F.lit(False)), _piece(escape(t), b.role == trained_role)))),
                F.array(_piece(F.lit(END), F.lit(False))),
            ),
        )
    )
    spans = F.expr(
        "aggregate(pieces, struct(0L as at, array_repeat(struct(0L as start, 0L as length), 0) as spans),"
        " (a, p) -> struct(a.at + length(p.text) as at,"
        " if(p.trained, array_append(a.spans, struct(a.at as start, bigint(length(p.text)) as length)), a.spans) as spans)).spans"
    )
    return (
        sorted_turns.withColumn("starts", starts)
        .withColumn("blocks", blocks)
        .withColumn("pieces", pieces)
        .select("conv_id", F.array_join(F.transform("pieces", lambda p: p.text), "").alias("formatted"), spans.alias("loss_spans"))
    )


def _piece(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add `turns` (role and text of each turn) and `loss_texts` (texts under the mask), read from the strings."""
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.size(F.split("formatted", r"<\|im_start\|>")))
    fields = F.transform(blocks, lambda b: F.split(F.replace(b, F.lit(END), F.lit("")), r"<\|im_sep\|>"))
    turns = F.flatten(
        F.transform(
            "fields",
            lambda f: F.transform(F.slice(f, 2, F.size(f)), lambda t: F.struct(unescape(f[0]).alias("role"), unescape(t).alias("text"))),
        )
    )
    masked = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s.start.cast("int") + 1, s.length.cast("int"))))
    return formatted.withColumn("fields", fields).withColumn("turns", turns).withColumn("loss_texts", masked).drop("fields")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return one row of counts and digests each."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (
        read_conversations(format_conversations(turns))
        .withColumn("loss_text", F.array_join("loss_texts", ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(spoken, 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
