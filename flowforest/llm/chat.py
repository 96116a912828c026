"""Chat formatting of reply trees.

Messages point at the message they answer. Every path from a first message to a last reply is a
possible conversation; the best-scored paths of each tree become one formatted text each, with
the character ranges a language model should learn from (the assistant's words).

A path's messages are found by self-joins over ancestors 1, 2, 4, ... steps up, so a thread of
n messages takes log2(n) joins and yields exactly one row for each of its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforest.session import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What follows the opening bracket in control strings of common chat templates.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|<SYS>>|</SYS>>|/?INST\]"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break control strings inside a text by one more backslash after their opening bracket."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def paths(messages: DataFrame) -> DataFrame:
    """Root-to-leaf paths of (``tree``, ``node``, ``parent``): rows (tree, leaf, node, up).

    ``up`` counts the steps from the leaf. Nodes must be unique within their tree. A parent that
    does not exist ends the path, so its orphans start conversations of their own.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jump = cut_lineage(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")))
    answered = jump.select("tree", F.col("above").alias("node")).distinct()
    found = nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")
    )
    step = 1
    while not jump.isEmpty():
        higher = found.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up")
        )
        found = cut_lineage(found.unionByName(higher))
        middle = jump.select("tree", F.col("node").alias("start"), F.col("above").alias("node"))
        jump = cut_lineage(middle.join(jump, ["tree", "node"]).select("tree", F.col("start").alias("node"), "above"))
        step *= 2
    return found


def format_conversations(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format the best ``branches`` paths of each reply tree (null: all of them).

    ``messages`` has ``tree``, ``node``, ``parent`` (null for a first message), ``role``,
    ``text`` and ``score``. Paths rank by their mean score, then by the smaller leaf. Null texts
    and roles are empty; null scores count as 0. Rows with a null ``tree`` form one tree.

    Returns ``tree``, ``leaf``, ``rank``, ``score``, ``formatted`` and ``learned``: the ranges
    (``start`` from 1, ``chars``) of the assistant's texts within ``formatted``.
    """
    # Joins never match a null, but a struct that holds one.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("key")))
    steps = paths(messages)
    content = messages.select(
        "tree",
        "node",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    rated = steps.join(content.select("tree", "node", "score"), ["tree", "node"])
    rated = rated.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = rated.withColumn("rank", F.row_number().over(order))
    if branches is not None:
        chosen = chosen.where(F.col("rank") <= branches)

    turns = steps.join(chosen, ["tree", "leaf"]).join(content.drop("score"), ["tree", "node"])
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = turns.withColumns({"head": head, "body": escape(F.col("text"))})
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(TURN_END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head") + 1
    turns = turns.withColumn("start", start)
    turn = F.struct("start", "role", F.length("body").alias("chars"), F.concat("head", "body", F.lit(TURN_END)).alias("turn"))
    grouped = turns.groupBy("tree", "leaf", "rank", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    learned = F.filter("turns", lambda turn: turn["role"] == LEARNED_ROLE)
    return grouped.select(
        F.col("tree.key").alias("tree"),
        "leaf",
        "rank",
        "score",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(learned, lambda turn: F.struct(turn["start"], turn["chars"])).alias("learned"),
    )


def read_turns(formatted: Column) -> Column:
    """Array of (``role``, ``text``) read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def turn(rendered: Column) -> Column:
        role = F.substring_index(rendered, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(rendered, F.length(role) + 2)).alias("text"),
        )

    return F.transform(turns, turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """The texts under the learned ranges, unescaped and joined without anything between."""
    texts = F.transform(learned, lambda span: unescape(F.substr(formatted, span["start"], span["chars"])))
    return F.array_join(texts, "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Turn (``conv_id``, ``turn``, ``role``, ``text``) rows into a reply tree with one branch.

    Every turn answers the one before it. Turns that share a number follow each other by role
    and text; a null number comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
