"""Conversations from reply trees, formatted for training.

Messages reply to a parent message.  Paths from each leaf up to its root are
found by joining the reply table with itself: every round doubles the distance
a row spans, so long threads need few rounds.  Branches are ranked by score, and
each chosen path becomes one formatted conversation whose turns can be read back
exactly.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

# A turn is TURN + role + TEXT + text + END.  Texts and roles never hold "<" once escaped.
TURN, TEXT, END = "<turn ", ">", "</turn>\n"


def escaped(text: Column) -> Column:
    """A text in which no control string can occur; null counts as empty."""
    plain = F.coalesce(text, F.lit(""))
    return F.replace(F.replace(F.replace(plain, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescaped(text: Column) -> Column:
    """The text that escaped() was given."""
    return F.replace(F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def chained(turns: DataFrame) -> DataFrame:
    """Reply rows (conv_id, node, parent, role, text, score) of conversations stored as numbered turns.

    Each turn replies to the one before it, so a conversation is one branch.
    Rows that repeat a turn number follow each other, ordered by role and text.
    Rows without a conv_id belong to no conversation and drop out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    numbered = turns.select("conv_id", place.alias("node"), "role", "text")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("conv_id", "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def branches(replies: DataFrame) -> DataFrame:
    """(conv_id, leaf, node, depth): every node on the path from each leaf to its root; depth 0 is the leaf.

    A reply whose parent is missing is a root.  Replies that form a circle hang
    on no root and lead from no leaf, so they give no branch.
    """
    links = replies.select("conv_id", "node", "parent").distinct()
    known = links.select("conv_id", F.col("node").alias("parent"))
    jumps = stored(links.join(known, ["conv_id", "parent"], "left_semi").select("conv_id", "node", "parent"))
    inner = jumps.select("conv_id", F.col("parent").alias("node"))
    paths = links.join(inner, ["conv_id", "node"], "left_anti").select(
        "conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth"))
    span = 1
    nodes = links.count()
    # Row (node, parent) of jumps spans ``span`` replies; paths hold depths below ``span``.
    while span <= nodes and not jumps.isEmpty():
        further = paths.join(jumps, ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("parent").alias("node"), (F.col("depth") + span).alias("depth"))
        paths = stored(paths.union(further))
        upper = jumps.select("conv_id", F.col("node").alias("parent"), F.col("parent").alias("upper"))
        jumps = stored(jumps.join(upper, ["conv_id", "parent"]).select("conv_id", "node", F.col("upper").alias("parent")))
        span *= 2
    return paths


def conversations(replies: DataFrame, most: int | None = None) -> DataFrame:
    """(conv_id, leaf, branch, formatted) of each conversation's branches, best first.

    Branches rank by the mean score of their messages, then by the smaller leaf;
    ``most`` keeps that many per conversation.  Null scores count as 0.
    """
    messages = replies.select("conv_id", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    turn = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")), F.lit(END))
    found = branches(replies).join(messages, ["conv_id", "node"]).groupBy("conv_id", "leaf").agg(
        F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct(-F.col("depth"), turn.alias("turn")))).alias("turns"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    formatted = F.concat_ws("", F.col("turns.turn")).alias("formatted")
    ranked = found.withColumn("branch", place)
    return (ranked.where(F.col("branch") <= most) if most else ranked).select("conv_id", "leaf", "branch", formatted)


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) read back from a formatted conversation, in order."""
    pieces = F.filter(F.split(formatted, END, -1), lambda x: x != "")
    role = lambda x: F.substring_index(F.substring(x, len(TURN) + 1, 1 << 30), TEXT, 1)
    return F.transform(pieces, lambda x: F.struct(
        unescaped(role(x)).alias("role"), unescaped(F.substring_index(x, TEXT, -1)).alias("text")))


def learned(turns: Column, role: str = "assistant") -> Column:
    """The texts under the loss mask: those of ``role``."""
    return F.transform(F.filter(turns, lambda t: t["role"] == role), lambda t: t["text"])


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """(start, length) in characters of each text under the loss mask, within the formatted conversation."""
    pieces = F.filter(F.split(formatted, END, -1), lambda x: x != "")
    size = lambda x: F.length(x).cast("long")
    mask = F.aggregate(
        pieces, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans")),
        lambda state, x: F.struct(
            (state["at"] + size(x) + len(END)).alias("at"),
            F.when(x.startswith(f"{TURN}{role}{TEXT}"), F.concat(state["spans"], F.array(F.struct(
                (state["at"] + len(TURN) + len(role) + len(TEXT)).alias("start"),
                (size(x) - len(TURN) - len(role) - len(TEXT)).alias("length"),
            )))).otherwise(state["spans"]).alias("spans"),
        ))
    return mask["spans"]
