"""Conversations from reply trees.

Messages reply to messages of the same tree.  Self-joins that double the reach
each time give every message its ancestors 1, 2, 4, ... steps up and the score
of the path to the root, so a tree of depth d takes log2(d) joins.  The best
branches are picked by score, their paths are unfolded from the same tables, and
each becomes one conversation under a chat template.

The template marks turns with control strings.  A control string inside a text
gets one backslash after its first character, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

TURN, SAYS, DONE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that common chat models read as control tokens; texts never contain them bare.
CONTROLS = (TURN, SAYS, DONE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_BARE = re.compile(rf"([<\[])(\\*)({_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")


def escape(text: str) -> str:
    return _BARE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class Conversation:
    """A formatted conversation and the spans (start, length in code points) that bear loss."""
    text: str
    loss: list[tuple[int, int]]


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> Conversation:
    """Turns (role, text) under the template; the texts of the role ``learned`` bear loss."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == learned:
            loss.append((at + len(head), len(body)))
        parts += [head, body, DONE]
        at += len(head) + len(body) + len(DONE)
    return Conversation("".join(parts), loss)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns a formatted conversation was made of."""
    turns = [part[len(TURN):].split(SAYS, 1) for part in text.split(DONE)[:-1]]
    return [(unescape(role), unescape(said)) for role, said in turns]


def reply_paths(messages: DataFrame, branches: int) -> DataFrame:
    """(tree_id, branch, depth, role, text): the messages on each tree's ``branches`` best paths, root first.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.  Of rows that share an
    id the smallest counts.  A message whose parent is NULL or missing is a root; messages in a
    cycle have no root and are on no path.  Paths rank by mean score (NULL: 0), then by leaf id.
    """
    fields = ["parent_id", "role", "text", "score"]
    nodes = materialize(
        messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .groupBy("tree_id", "message_id").agg(F.min(F.struct(*fields)).alias("_row"))
        .select("tree_id", "message_id", *[f"_row.{f}" for f in fields]), "messages")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("_known"))
    # up: the ancestor 2^k steps above, NULL past the root; total and size: the path below it.
    reach = materialize(nodes.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"),
        F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("size")), "reach")
    jumps, most = [], nodes.count()
    while reach.where("up IS NOT NULL").limit(1).count() and 1 << len(jumps) <= most:
        jumps.append(reach.where("up IS NOT NULL").select("tree_id", "message_id", "up"))
        above = reach.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"),
                             F.col("total").alias("_total"), F.col("size").alias("_size"))
        moved = reach.where("up IS NOT NULL").join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"),
            (F.col("size") + F.col("_size")).alias("size"))
        reach = materialize(reach.where("up IS NULL").unionByName(moved), "reach")
    leaves = reach.where("up IS NULL").join(
        nodes.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("size")).desc(), "message_id")
    path = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).select(
        "tree_id", "branch", "message_id", F.col("size").alias("depth"))
    for k in reversed(range(len(jumps))):
        above = path.join(jumps[k], ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("depth") - (1 << k)).alias("depth"))
        path = materialize(path.unionByName(above), "path")
    return path.join(nodes, ["tree_id", "message_id"]).select("tree_id", "branch", "depth", "role", "text")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, branch, formatted, loss): one conversation per chosen path; NULL role or text is empty.

    ``loss`` lists the spans (start, length) in code points that bear loss.
    """
    paths = reply_paths(messages, branches).groupBy("tree_id", "branch").agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))

    @F.pandas_udf("formatted string, loss array<struct<start: long, length: long>>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        made = [format_turns([(r or "", t or "") for r, t in zip(*row)]) for row in zip(roles, texts)]
        return pd.DataFrame({"formatted": [c.text for c in made],
                             "loss": [[{"start": s, "length": n} for s, n in c.loss] for c in made]})

    return paths.select("tree_id", "branch", formatted("turns.role", "turns.text").alias("made")).select(
        "tree_id", "branch", "made.formatted", "made.loss")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from the formatted text."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, loss in zip(texts, spans):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in loss)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select(F.col("tree_id").alias("conv_id"), digest("formatted", "loss").alias("read")).select("conv_id", "read.*")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches (conv_id, turn, role, text): each turn replies to the one before.

    Turns with one number stand in the order of role and text; repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return turns.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))
