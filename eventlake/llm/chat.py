"""Conversations out of reply trees, written in a chat template.

Every message names the one it answers. Repeated self-joins find each message's ancestors 1, 2, 4, 8, ...
steps up, so the longest path costs only as many joins as its length has binary digits. That gives
the scores of all root-to-leaf paths; each tree keeps its best ones, whose messages the same
joins then list. Only ids move in them; the texts are joined once, at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from eventlake.llm.storage import stored


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked: ``start`` role ``middle`` text ``end``.

    ``reserved`` are control strings of tokenizers and other templates. None of them, nor the marks, is ever left in
    a text: a backslash after its first character breaks it up, one more if some are there already, so that reading
    gives every text back. This needs control strings whose first character occurs nowhere else in any of them.
    """

    start: str = "<|start|>"
    middle: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|startoftext|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
    learned_roles: frozenset[str] = frozenset({"assistant"})
    _patterns: tuple[re.Pattern, re.Pattern, re.Pattern] = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        controls = {self.start, self.middle, self.end, *self.reserved}
        first = {c[:1] for c in controls}
        if "" in first or any(x in c[1:] for c in controls for x in (*first, "\\")) or "\\" in first:
            raise ValueError("a control string's first character must occur nowhere else in them, and none may hold a backslash")
        rests = {x: "|".join(re.escape(c[1:]) for c in sorted(controls) if c[0] == x) for x in sorted(first)}
        found = [rf"(?<={re.escape(x)})%s(?=\\*(?:{rest}))" for x, rest in rests.items()]
        turn = f"{re.escape(self.start)}(.*?){re.escape(self.middle)}(.*?){re.escape(self.end)}"
        object.__setattr__(self, "_patterns", (re.compile("|".join(x % "" for x in found)), re.compile("|".join(x % r"\\" for x in found)), re.compile(turn, re.DOTALL)))

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub("", text)

    def format(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The turns (role, text) as one string, and the [start, end) of each text to be learned, in code points."""
        parts, spans, size = [], [], 0
        for role, text in turns:
            head, body = f"{self.start}{self.escape(role)}{self.middle}", self.escape(text)
            if role in self.learned_roles:
                spans.append((size + len(head), size + len(head) + len(body)))
            parts += [head, body, self.end]
            size += len(head) + len(body) + len(self.end)
        return "".join(parts), spans

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The turns back from ``format``."""
        return [(self.unescape(role), self.unescape(text)) for role, text in self._patterns[2].findall(formatted)]


def in_turn(rows: DataFrame, *, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Rows of linear conversations as messages of ``chosen_paths``: each answers the one before it.

    Order is by turn, a null first, then role and text, so repeated turns and rows all stay.
    """
    at = F.row_number().over(Window.partitionBy(conversation).orderBy(turn, "role", "text"))
    rows = rows.select(F.col(conversation).alias("tree"), at.cast("bigint").alias("message"), "role", "text")
    return rows.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def _ancestors(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """For k = 0, 1, ...: (tree, message, up), the ancestor 2**k steps up; and every message's path from its root: length and total score."""
    now = stored(links.select("tree", "message", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("length"), F.col("score").alias("total")), "ancestors")
    rooted, below = now.where("up IS NULL"), now.where("up IS NOT NULL")
    jumps, before = [], None
    while (left := below.count()) and left != before:  # in a circle of replies none ever ends
        jumps.append(below.select("tree", "message", "up"))
        above = rooted.unionByName(below).select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("length").alias("more"), F.col("total").alias("added"))
        now = stored(
            below.join(above, ["tree", "up"]).select("tree", "message", F.col("next").alias("up"), (F.col("length") + F.col("more")).alias("length"), (F.col("total") + F.col("added")).alias("total")),
            "ancestors",
        )
        # Only messages whose path is still open are joined again.
        rooted, below = rooted.unionByName(now.where("up IS NULL")), now.where("up IS NOT NULL")
        before = left
    return jumps, rooted.drop("up")


def chosen_paths(messages: DataFrame, *, best: int | None = 1) -> DataFrame:
    """(tree, leaf, rank, place, role, text): the messages of each tree's ``best`` root-to-leaf paths, all with None.

    ``messages`` has tree, message, parent, score, role and text. Paths rank by their mean score, then by the leaf's id. A null score counts as 0.
    Of several messages with one id in a tree the smallest (parent, score, role, text) stays. An answer to a
    missing message begins a path. Messages without tree or id are left out, and so are circles of
    replies, which have no root.
    """
    kept = ["parent", "score", "role", "text"]
    rows = messages.where("tree IS NOT NULL AND message IS NOT NULL").withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0)))
    rows = stored(rows.groupBy("tree", "message").agg(F.min(F.struct(*kept)).alias("row")).select("tree", "message", "row.*"), "messages")
    ids = rows.select("tree", F.col("message").alias("parent"), F.lit(True).alias("there"))
    links = rows.select("tree", "message", "parent", "score").join(ids, ["tree", "parent"], "left").withColumn("parent", F.when(F.col("there"), F.col("parent")))
    jumps, ends = _ancestors(links)
    answered = rows.select("tree", F.col("parent").alias("message"))
    leaves = ends.join(answered, ["tree", "message"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy((F.col("total") / F.col("length")).desc(), "message"))
    leaves = leaves.withColumn("rank", rank)
    leaves = leaves if best is None else leaves.where(F.col("rank") <= best)
    path = stored(leaves.select("tree", "message", F.col("message").alias("leaf"), "rank", F.col("length").alias("place")), "paths")
    for k, jump in reversed(list(enumerate(jumps))):
        higher = path.join(jump, ["tree", "message"]).select("tree", F.col("up").alias("message"), "leaf", "rank", (F.col("place") - (1 << k)).alias("place"))
        path = path.unionByName(stored(higher, "paths"))
    return path.join(rows.select("tree", "message", "role", "text"), ["tree", "message"]).select("tree", "leaf", "rank", "place", "role", "text")


def formatted(paths: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(tree, leaf, rank, formatted, loss_spans) for each path of ``chosen_paths``, as one conversation.

    ``loss_spans`` are the [start, end) of the assistant's texts within ``formatted``, in code points. A null role
    or text is empty. A conversation is one value, so it has to fit a worker's memory.
    """
    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches):
        for batch in batches:
            found = [template.format([(t["role"], t["text"]) for t in turns]) for turns in batch.pop("turns")]
            spans = [[{"start": a, "end": b} for a, b in x[1]] for x in found]
            yield batch.assign(formatted=pd.Series([x[0] for x in found], batch.index, str), loss_spans=pd.Series(spans, batch.index, object))

    kinds = ", ".join(f"{name} {kind}" for name, kind in turns.drop("turns").dtypes)
    return turns.mapInPandas(write, f"{kinds}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")
