"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trainable. An example is one text plus the
span of that text that the loss covers.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Marker strings that
occur inside a role or text (the three markers, and the common chat controls
``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after their first
character, and already escaped ones get one more. So no text can open or close
a turn, and ``unescape`` gives back exactly what went in.

Rows: a conversation is read by turn number, ties by role and then text, and
repeated rows are repeated turns. NULL roles and texts count as empty; a NULL
``conv_id`` is one conversation. Columns other than the four named ones are
ignored. An empty table gives no examples. A conversation must fit in one row,
since its last example holds all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_AFTER_FIRST = r"(?=\|turn\|>|\|text\|>|\|end\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with every control string broken by one more backslash."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _AFTER_FIRST, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _AFTER_FIRST, "$1")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn, and one for turns that no reply follows.

    Returns ``conv_id``, ``example_no`` (the position of its last turn, from 1),
    ``text``, ``loss_start`` (0-based) and ``loss_chars``. When a conversation
    does not end with an assistant turn, a last example with an empty loss span
    holds the whole of it, so that no turn is lost.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    per_conversation = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    written = per_conversation.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.length(escape(t["text"])).alias("chars"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)).alias("text"),
        )).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.get("turns", i - 1)["reply"] | (i == F.size("turns")))
    examples = written.select("conv_id", "turns", F.explode(ends).alias("example_no"))
    last = F.element_at("turns", F.col("example_no"))
    examples = examples.select(
        "conv_id", "example_no",
        F.array_join(F.slice(F.col("turns")["text"], F.lit(1), F.col("example_no")), "").alias("text"),
        F.when(last["reply"], last["chars"]).otherwise(0).alias("loss_chars"))
    return examples.select(
        "conv_id", "example_no", "text",
        (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_turns(text: Column) -> Column:
    """The turns written in an example's text, as an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, END, 1), TEXT, -1)).alias("text")))


def read_loss(text: Column, start: Column, chars: Column) -> Column:
    """The original text under the loss span."""
    return unescape(F.substring(text, start + 1, chars))


def summarise_conversations(examples: DataFrame) -> DataFrame:
    """Digests of what the examples hold, to compare with the source turns.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` over role and text of each
    turn, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` over
    the trainable text of all examples in order; ``formatted_chars``, the length
    of all examples; ``n_examples``.
    """
    whole = F.max_by("text", "example_no")
    losses = F.sort_array(F.collect_list(F.struct(
        "example_no", read_loss(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("text"))))
    read = examples.groupBy("conv_id").agg(
        read_turns(whole).alias("turns"), F.array_join(losses["text"], "").alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"), F.count("*").alias("n_examples"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
