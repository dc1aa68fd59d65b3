"""Formats conversations as training text, with Spark expressions only.

A conversation's turns are collected and sorted, neighbouring turns of one role share a block, and the
blocks are joined into one string:

    <|start|>user<|text|>first<|next|>second<|end|><|start|>assistant<|text|>answer<|end|>

Control strings inside a role or a text get a tilde behind their first character (`</s>` becomes `<~/s>`),
and those that already have tildes get one more, so that reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: What follows the bracket of a control string: of this template, and of others that a model may know.
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"([<\[])(~*)" + _CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"([<\[])~(~*)" + _CONTROL, "$1$2$3")


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, `formatted`, and `parts`, the loss mask over `formatted`.

    `parts` holds, in order, what `formatted` is made of: `before`, `content`, `after`, and `trained`, which is
    true where the model should learn `content`. Turns are sorted by their number, NULL first; equal numbers by
    role and text, and repeated rows all stay. A NULL role or text is empty text, and rows with a NULL
    conversation form one conversation. Other columns are not read. A conversation becomes one string, so it
    has to fit in a task's memory.
    """
    content = F.struct(
        turns[turn].alias("turn"),
        F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(turns[conversation]).agg(F.sort_array(F.collect_list(content)).alias("turns"))

    def at(number: Column) -> Column:
        return F.get("turns", number)["role"]

    def part(one: Column, number: Column) -> Column:
        opens = (number == 0) | (at(number - 1) != one["role"])
        closes = (number == F.size("turns") - 1) | (at(number + 1) != one["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(START), escape(one["role"]), F.lit(TEXT))).otherwise(NEXT).alias("before"),
            escape(one["text"]).alias("content"),
            F.when(closes, END).otherwise("").alias("after"),
            (one["role"] == trained_role).alias("trained"),
        )

    parts = sorted_turns.select(conversation, F.transform("turns", part).alias("parts"))
    pieces = F.transform("parts", lambda p: F.concat(p["before"], p["content"], p["after"]))
    return parts.select(conversation, F.array_join(pieces, "").alias("formatted"), "parts")


def _quoted(marker: str) -> str:
    return marker.replace("|", r"\|")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, _quoted(START)), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.substring_index(F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block)), END, 1)
        return F.transform(
            F.split(texts, _quoted(NEXT)),
            lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and digests what can be read back from the result.

    Per conversation: the number of turns and the SHA-256 of `role\\ntext\\n` for each, the length and the
    SHA-256 of the text that the loss mask covers, and the length of the formatted text.
    """
    formatted = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.filter("parts", lambda part: part["trained"])
    trained_text = F.array_join(F.transform(trained, lambda part: unescape(part["content"])), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        trained_text.alias("trained_text"),
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
