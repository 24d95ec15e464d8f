"""The prefix tree of conversations, peeled from its deepest turns to the root.

At each depth the conversations that end there join the nodes that deeper ones left over; equal paths merge into one node,
are counted, lose their last turn and meet again one level up. Conversations are first put in the order of their paths, so
every part of that order holds whole subtrees and peels them on its own. Only nodes on the path of a part's first or last
conversation can reach into a neighbouring part. Their partial counts, a few for each part, are merged and peeled last.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package

#: Hexadecimal digits that stand for one turn in a path.
TURN = 32
#: Conversation ids that one row lists together.
LISTED = 65_536
#: Turns that one task peels.
TURNS = 200_000
TREE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
#: ``node`` and ``parent`` name nodes that several parts share; ``words`` are those of the node's last turn.
TYPES = dict.fromkeys(TREE, pa.int64()) | {"ends_sha256": pa.string(), "words": pa.int64(), "node": pa.string(),
                                           "parent": pa.string()}
SCHEMA = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in TYPES.items())


@dataclass
class Node:
    """What is known of a node so far; ``below`` holds the rows of its finished children."""

    first: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[dict] = field(default_factory=list)

    def meet(self, first: int, n_convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n_convs += n_convs

    def take(self, child: Node, row: dict) -> None:
        """Merge a finished child, whose path leads here without its last turn."""
        self.meet(child.first, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved
        self.below.append(row)

    def finish(self, words: int) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * words

    def row(self, depth: int, **more: object) -> dict:
        return {"conv_id": self.first, "depth": depth, "n_convs": self.n_convs, "n_children": self.n_children,
                "n_leaves": self.n_leaves, "saved_tokens": self.saved, "ends_sha256": self.ends, **more}


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Per path and range of ids: the path, its turns' word counts and the ids of the conversations that take it.

    A path has a fixed number of digits for each turn, so a shorter one is the beginning of its extensions.
    """
    def part(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name], F.lit(""))

    def digest(turn: Column) -> Column:
        role, text = part(turn, "role"), part(turn, "text")
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, TURN)

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    paths = conversations.select(
        "conv_id", F.array_join(F.transform(turns, digest), "").alias("path"),
        F.transform(turns, lambda t: F.regexp_count(part(t, "text"), F.lit("[^ \\t-\\r]+")).cast("long")).alias("words"))
    return (paths.groupBy("path", "words", F.floor(F.col("conv_id") / LISTED).alias("range"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select("path", "words", "range", F.col("ids")[0].alias("first"), F.size("ids").alias("n"),
                    F.array_join("ids", ",").alias("ids")))


def ended_conversations(batches: Iterable[pa.RecordBatch]) -> tuple[dict[int, dict[str, Node]], dict[str, list[int]]]:
    """Nodes in which conversations end, by depth and path, and the word counts of each path.

    Rows come in the order of ``path`` and ``range``, so lists of ids pass through the hash piece by piece.
    """
    ended: dict[int, dict[str, Node]] = defaultdict(dict)
    words, last, running = {}, None, None
    for batch in batches:
        for row in batch.to_pylist():
            path = row["path"]
            if path != last:
                if last is not None:
                    node.ends = running.hexdigest()
                node = ended[len(path) // TURN][path] = Node()
                words[path], last, running = row["words"], path, hashlib.sha256()
            else:
                running.update(b",")
            node.meet(row["first"], row["n"])
            running.update(row["ids"].encode())
    if last is not None:
        node.ends = running.hexdigest()
    return ended, words


def name(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()


def peel(ended: dict[int, dict[str, Node]], words: dict[str, list[int]]) -> Iterator[dict]:
    """Rows of all nodes of one part of the order, deepest first.

    Nodes that may reach into other parts come with partial counts and a name as ``node``. Rows right below them have that
    name as ``parent`` until the parent's id is known.
    """
    edges = {min(words), max(words)} if words else set()
    level, counts = {}, {}
    for depth in range(max(ended, default=-1), -1, -1):
        for path, node in ended.get(depth, {}).items():
            if path in level:
                level[path].meet(node.first, node.n_convs)
                level[path].ends = node.ends
            else:
                level[path], counts[path] = node, words[path]
        shared = {edge[:depth * TURN]: words[edge] for edge in edges if len(edge) >= depth * TURN}
        for path in shared.keys() - level.keys():
            level[path], counts[path] = Node(), shared[path]
        above, above_counts = {}, {}
        for path, node in level.items():
            own = counts[path][depth - 1] if depth else 0
            parent = path[:-TURN]
            if path in shared:
                for row in node.below:
                    yield row | {"parent": name(path)}
                yield node.row(depth, words=own, node=name(path), parent=name(parent) if depth else None)
                continue
            node.finish(own)
            for row in node.below:
                yield row | {"parent_conv_id": node.first}
            if parent not in above:
                above[parent], above_counts[parent] = Node(), counts[path]
            above[parent].take(node, node.row(depth))
        level, counts = above, above_counts


def peel_shared(rows: Iterable[dict]) -> Iterator[dict]:
    """Finished rows of the nodes that parts share, from one row per node with the sums of its partial counts."""
    nodes = {r["node"]: (r, Node(r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                 r["ends_sha256"])) for r in rows}
    for row, node in sorted(nodes.values(), key=lambda x: -x[0]["depth"]):
        node.finish(row["words"])
        for child in node.below:
            yield child | {"parent_conv_id": node.first}
        own = node.row(row["depth"], node=row["node"])
        if row["parent"] is None:
            yield own
        else:
            nodes[row["parent"]][1].take(node, own)


def in_batches(rows: Iterator[dict], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(part, schema=pa.schema(list(TYPES.items())))


def prefix_tree(conversations: DataFrame, turns_per_task: int = TURNS) -> DataFrame:
    """One row per different beginning of the ``conversations``, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text`` in order; null or empty
    turns make a conversation without turns, null roles and texts are empty. Repeated rows count as often as they occur.
    An empty table gives no rows.

    Columns: ``conv_id``, the smallest among the node's conversations, which with ``depth`` identifies the node;
    ``parent_conv_id``, the parent's; ``n_convs`` that begin so; ``n_children`` and ``n_leaves`` of its subtree;
    ``saved_tokens``, the words that need not be computed again if the subtree's turns are shared; ``ends_sha256``, the
    digest of the ascending ids that end in the node. A path is held by one task, with 32 bytes for each of its turns.
    """
    paths = stored(conversation_paths(conversations), "paths")
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    ordered = paths.repartitionByRange(turns // turns_per_task + 1, "path").sortWithinPartitions("path", "range")
    rows = stored(with_package(ordered).mapInArrow(lambda b: in_batches(peel(*ended_conversations(b))), SCHEMA), "nodes")

    shared = (rows.where("node is not null").groupBy("node", "parent", "depth", "words")
              .agg(F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
                   *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    top = stored(shared.repartition(1).mapInArrow(
        lambda batches: in_batches(peel_shared(r for b in batches for r in b.to_pylist())), SCHEMA), "shared-nodes")
    below = (rows.where("node is null and parent is not null").drop("parent_conv_id")
             .join(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    whole = rows.where("node is null and parent is null").select(TREE).unionByName(top.select(TREE)).unionByName(below.select(TREE))
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
