"""Format conversations for training and expand every reply into its own example.

A conversation becomes one transcript in which control strings mark each turn. Every
assistant turn gives an example: all turns before it are context, and only the reply
is trained on. Since the context is everything up to the reply, each example is a
beginning of the transcript, and is cut from it at the span of its reply.

Texts may hold control strings themselves. A backslash is put between the ``<`` and
the ``|`` that could start one, after any backslashes that are there already, so it
can be taken out again exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``transcript`` and its ``replies``, spans (start, length) of characters.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null role or text is empty. Rows with the same turn number follow each
    other by role, then text. Rows with a null id form one conversation. A span covers
    the escaped text of a reply without its control strings.
    """
    empty = lambda c: escape(F.coalesce(F.col(c), F.lit("")))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(START), empty("role"), F.lit(BODY))
    row = F.struct(
        turn.alias("order"), head.alias("head"), empty("text").alias("body"), F.col("role").eqNullSafe(TRAINED_ROLE).alias("trained")
    )
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    transcript = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(t["head"])
        span = F.array(F.struct(start.alias("start"), F.char_length(t["body"]).alias("length")))
        return F.struct(
            (start + F.char_length(t["body"]) + len(END)).alias("at"),
            F.when(t["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    replies = F.aggregate("turns", nothing, add, lambda s: s["spans"])
    return rows.select("conv_id", transcript.alias("transcript"), replies.alias("replies"))


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``text`` up to the end of the reply, and where the trained part starts."""
    rows = formatted.select("conv_id", "transcript", F.posexplode("replies").alias("example", "reply"))
    end = F.col("reply.start") + F.col("reply.length")
    return rows.select(
        "conv_id",
        "example",
        F.concat(F.substring("transcript", F.lit(1), end), F.lit(END)).alias("text"),
        F.col("reply.start").alias("loss_start"),
        F.col("reply.length").alias("loss_length"),
    )


def turns_of(transcript: Column) -> Column:
    """The turns (role, text) that a transcript holds."""
    marked = F.filter(F.split(transcript, r"<\|im_start\|>"), lambda t: t != "")
    parts = lambda t: F.split(F.regexp_replace(t, r"<\|im_end\|>$", ""), r"<\|im_body\|>")
    return F.transform(marked, lambda t: F.struct(unescape(parts(t)[0]).alias("role"), unescape(parts(t)[1]).alias("text")))


def chat_report(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of what its examples train on, read back from the formatted output.

    ``formatted_chars`` counts the texts of all examples; a conversation without replies has none.
    """
    formatted = format_conversations(turns)
    reply = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))
    trained = (
        training_examples(formatted)
        .select("conv_id", F.struct("example", unescape(reply).alias("reply")).alias("part"), F.char_length("text").alias("chars"))
        .groupBy(F.col("conv_id").alias("trained_id"))
        .agg(F.array_join(F.sort_array(F.collect_list("part"))["reply"], "").alias("trained"), F.sum("chars").alias("chars"))
        .select("trained_id", F.char_length("trained").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "chars")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("conv_id", turns_of(F.col("transcript")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256")
    )
    return read.join(trained, F.col("conv_id").eqNullSafe(F.col("trained_id")), "left").select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.coalesce("loss_chars", F.lit(0)).cast("long").alias("loss_chars"),
        F.coalesce("loss_sha256", F.sha2(F.lit(""), 256)).alias("loss_sha256"),
        F.coalesce("chars", F.lit(0)).cast("long").alias("formatted_chars"),
    )
