"""Conversations for training, from trees of replies.

Messages point to the message they answer. Every leaf ends one path from its root, and the best
paths of each tree become conversations. Paths are found by self-joins that double their reach:
each message first learns its parent, then the ancestor two steps up, then four, so a thread of a
thousand turns takes ten joins. Going back down the same tables lists the messages of the chosen
paths only.

A turn is written as ``<|role|>``, a line break, the text, ``<|end|>`` and a line break. A backslash
parts these marks where a text contains them, and backslashes are doubled, so texts can be read back
exactly. The loss mask lists the stretches that an assistant wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.sources.storage import checkpoint

END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no mark of the template begins or ends; null counts as empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(conversation: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns, at = [], 0
    while at < len(conversation):
        role_end = conversation.index("|>\n", at)
        text_end = conversation.index(END, role_end)
        turns.append((unescaped(conversation[at + 2 : role_end]), unescaped(conversation[role_end + 3 : text_end])))
        at = text_end + len(END)
    return turns


def reply_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """(leaf, node, up) for the messages on the chosen root-to-leaf paths; up counts steps from the leaf.

    ``messages``: id, parent, score. A path's score is the sum of its messages' scores (null: 0); ties go to
    the smallest leaf. A message whose parent is null or missing is a root. Messages that answer each other in
    a circle have no root and are on no path. With ``paths_per_tree`` null, all paths are chosen.
    """
    known = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    start = messages.select("id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    parent = F.when(F.col("known"), F.col("parent"))
    # Of the next 1, 2, 4... messages from each one up: what follows them, the sum of scores, and the topmost.
    reach = [checkpoint(start.join(known, "parent", "left").select("id", parent.alias("next"), "score", F.col("id").alias("top")))]
    messages_in_all = reach[0].count()
    while 2 ** (len(reach) - 1) <= messages_in_all and reach[-1].where("next is not null").limit(1).count():
        above = reach[-1].select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("score").alias("_score"), F.col("top").alias("_top"))
        joined = reach[-1].where("next is not null").join(above, "next")
        further = joined.select("id", F.col("_next").alias("next"), (F.col("score") + F.col("_score")).alias("score"), F.col("_top").alias("top"))
        reach.append(checkpoint(reach[-1].where("next is null").unionByName(further)))

    answered = messages.select(F.col("parent").alias("id")).where("id is not null")
    leaves = reach[-1].where("next is null").join(answered, "id", "left_anti")
    if paths_per_tree is not None:
        rank = F.row_number().over(Window.partitionBy("top").orderBy(F.col("score").desc(), "id"))
        leaves = leaves.withColumn("_rank", rank).where(F.col("_rank") <= paths_per_tree)
    paths = leaves.select(F.col("id").alias("leaf"), F.col("id").alias("node"), F.lit(0).cast("long").alias("up"))
    for level in range(len(reach) - 2, -1, -1):
        jump = reach[level].where("next is not null").select(F.col("id").alias("node"), "next")
        further = paths.join(jump, "node").select("leaf", F.col("next").alias("node"), (F.col("up") + 2**level).alias("up"))
        paths = checkpoint(paths.unionByName(further))
    return paths


def format_conversations(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """(leaf, n_turns, conversation, loss_mask) for each chosen path of ``messages``.

    ``messages``: id (unique), parent, role, text, score; other columns are ignored. loss_mask has the
    (start, end) of every text by the assistant, in code points of the conversation. Null roles and texts are empty.
    """
    texts = messages.select(F.col("id").alias("node"), escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
    turns = reply_paths(messages, paths_per_tree).join(texts, "node").select("leaf", (-F.col("up")).alias("at"), "role", "text")
    written = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit(END))
    # The text of a turn ends where its closing mark begins.
    so_far = Window.partitionBy("leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("end", F.sum(F.length(written)).over(so_far).cast("int") - len(END))
    turn = F.struct("at", written.alias("written"), (F.col("end") - F.length("text")).alias("start"), "end", (F.col("role") == LEARNED_ROLE).alias("learned"))
    paths = turns.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    learned = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["end"]))
    return paths.select("leaf", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.written", "").alias("conversation"), learned.alias("loss_mask"))



def threads(conversations: DataFrame) -> DataFrame:
    """Messages for ``format_conversations`` from rows of (conv_id, turn, role, text), each answering the one before.

    Rows of equal turns follow each other by role and text. The rows of a null conv_id are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = conversations.withColumn("_n", F.row_number().over(order))
    own = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    parent = F.when(F.col("_n") > 1, F.concat_ws("/", own, F.col("_n") - 1))
    return numbered.select("conv_id", F.concat_ws("/", own, "_n").alias("id"), parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))
