"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes one example: all turns before it are context, and
its reply alone is trainable. A conversation that does not end with an assistant
turn gives one more example without a trainable reply, so that the examples
hold every turn. Only DataFrame functions are used.

The template writes a turn as ``<role>text</>`` and a line break. Within roles
and texts the characters ``\\``, ``<`` and ``>`` are written as ``\\b``, ``\\l`` and
``\\g``, so nobody can forge a mark, and ``unescape`` restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.text import whole_text

TURN_END = "</>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``; the backslash comes last, as no other step makes one."""
    return F.replace(F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example from rows (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, ``example`` (from 1 within its conversation), ``text``
    (context and reply), and ``loss_start`` and ``loss_chars``, the trainable part
    in characters from 1; ``loss_chars`` is null where nothing is trainable.

    Turns are ordered by ``turn``, a null one first; ties, repeated rows included,
    by role and text, and all are kept. Null roles and texts are empty. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. A conversation is one
    unit of work and must fit into a task, as its last example holds all of it.
    """
    role, text = escape(whole_text(F.col("role"))), escape(whole_text(F.col("text")))
    marked = turns.select(
        "conv_id", F.struct(
            F.col("turn").alias("turn"), role.alias("role"), text.alias("text")).alias("t"))
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit("<"), t["role"], F.lit(">"), t["text"], F.lit(TURN_END)))
    last = F.size("turns")
    places = F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == last))
    one = whole.select("conv_id", "turns", written.alias("written"), F.posexplode(places).alias("example", "place"))
    target = F.element_at("turns", F.col("place"))
    trainable = F.when(target["role"] == "assistant", F.char_length(target["text"]))
    return one.select(
        "conv_id", (F.col("example") + 1).alias("example"),
        F.array_join(F.slice("written", F.lit(1), F.col("place")), "").alias("text"),
        trainable.cast("long").alias("loss_chars")).select(
        "conv_id", "example", "text",
        (F.char_length("text") - F.col("loss_chars") - len(TURN_END) + 1).alias("loss_start"), "loss_chars")


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read from their texts and masks alone.

    Columns: ``conv_id``, ``turns`` (array of role and text, from the longest example),
    ``trainable`` (the text under all masks, in order) and ``formatted_chars`` (over all examples).
    """
    reply = F.substring(F.col("text"), F.col("loss_start").cast("int"), F.col("loss_chars").cast("int"))
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("loss_chars").isNotNull(), F.struct("example", reply.alias("reply"))))).alias("replies"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    pieces = F.split("text", TURN_END)
    turns = F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(2)), ">", 1)).alias("role"),
            unescape(F.substring_index(p, ">", -1)).alias("text")))
    return grouped.select(
        "conv_id", turns.alias("turns"),
        unescape(F.array_join(F.transform("replies", lambda r: r["reply"]), "")).alias("trainable"), "formatted_chars")
