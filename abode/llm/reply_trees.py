"""Chat formatting of reply trees, in DataFrame operations only.

Messages form trees: each names the message that it answers. Repeated self-joins
double the distance to a known ancestor, so a thread of n messages takes log2(n)
rounds. They give every message its root, its depth and the score of its branch.
The best branch of each root becomes one conversation.

A turn is written as ``<|turn|>role``, a new line, its text and ``<|end|>``. In
texts, a backslash goes into each control string, also of other common templates;
where backslashes stand there already, one is added, so reading takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.store import written

TURN, END = "<|turn|>", "<|end|>\n"
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _role_out(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Root, depth and total score of every message, and the ancestors 1, 2, 4, … steps up."""
    parent = messages.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    known = messages.select("tree", "node", "parent", "score").join(parent, ["tree", "parent"], "left").select(
        "tree", "node", "up", F.col("node").alias("root"), F.lit(1).alias("depth"), F.coalesce("score", F.lit(0.0)).alias("total")
    )
    steps = []
    rounds = messages.count().bit_length() + 1
    while True:
        known = written(known, "ancestors")
        if len(steps) == rounds or known.where("up is not null").isEmpty():
            return known.where("up is null").drop("up"), steps
        steps.append(known.where("up is not null").select("tree", "node", "up"))
        above = known.select("tree", F.col("node").alias("up"), *[F.col(c).alias(f"{c}_above") for c in ("up", "root", "depth", "total")])
        moved = known.join(above, ["tree", "up"]).select(
            "tree",
            "node",
            F.col("up_above").alias("up"),
            F.col("root_above").alias("root"),
            (F.col("depth") + F.col("depth_above")).alias("depth"),
            (F.col("total") + F.col("total_above")).alias("total"),
        )
        known = known.where("up is null").unionByName(moved)


def format_best_branches(messages: DataFrame) -> DataFrame:
    """Write the best branch of every reply tree as one conversation.

    ``messages`` has ``tree``, ``node``, ``parent`` (long), ``role``, ``text`` and
    ``score`` (double); (tree, node) names a message. A message without a parent in
    its tree is a root. The branch with the highest mean score wins, then the
    longer one, then the one with the smaller last node. Returns ``tree``,
    ``root`` and ``pieces``, an array of (``text``, ``loss``) that joins to the
    formatted conversation; ``loss`` marks the texts of assistants. Null roles and
    texts are empty, null scores 0. Of messages with the same name, the first by
    parent, role, text and score counts. Left out are messages with a null tree or
    node, which have no name, and those that answer each other in a circle, which
    have no root.
    """
    named = messages.where("tree is not null and node is not null")
    once = named.groupBy("tree", "node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
    messages = written(once.select("tree", "node", "m.*"), "messages")
    known, steps = _ancestors(messages)
    answered = messages.select("tree", F.col("parent").alias("node"))
    last = known.join(answered, ["tree", "node"], "left_anti")
    rank = F.struct(F.col("total") / F.col("depth"), "depth", -F.col("node"))
    ends = written(last.groupBy("tree", "root").agg(F.max_by("node", rank).alias("node"), F.count("*").alias("branches")), "ends")
    straight = ends.where("branches = 1").select("tree", "root")
    chosen = known.join(straight, ["tree", "root"]).select("tree", "node")
    marked = ends.where("branches > 1").select("tree", "node")
    if not marked.isEmpty():
        for step in steps:
            marked = written(marked.unionByName(marked.join(step, ["tree", "node"]).select("tree", F.col("up").alias("node"))), "marked")
        chosen = chosen.unionByName(marked)
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    head = F.concat(F.lit(TURN), _role_out(role), F.lit("\n"))
    turn = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(text).alias("text"), (role == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    placed = messages.select("tree", "node", turn.alias("turn")).join(known.join(chosen, ["tree", "node"]), ["tree", "node"])
    ordered = F.array_sort(F.collect_list(F.struct("depth", "turn")))
    return placed.groupBy("tree", "root").agg(F.flatten(F.transform(ordered, lambda t: t["turn"])).alias("pieces"))


def formatted(pieces: str) -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: str) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def read_turns(conversation: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    turns = F.filter(F.split(conversation, r"<\|end\|>\n"), lambda t: t != "")

    def read(turn: Column) -> Column:
        body = F.substring(turn, len(TURN) + 1, 1 << 30)
        return F.struct(
            _role_in(F.substring_index(body, "\n", 1)).alias("role"),
            unescaped(F.regexp_replace(body, r"\A[^\n]*\n", "")).alias("text"),
        )

    return F.transform(turns, read)
