"""The prefix tree against a plain walk over all beginnings, in one part and in many."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundspark.llm.prefixtree import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, node int, `a.b` int"


def expected(conversations: list[tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    paths = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in conversations]
    for i, path in paths:
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1].encode().split()) if path else 0
    ends = {p: ",".join(map(str, sorted(i for i, own in paths if own == p))) for p in members}
    return sorted((min(ids), len(p), min(members[p[:-1]]) if p else -1, len(ids), children[p], leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, ids in members.items())


def rows(tree) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Invented chats: many copies, common first turns, one very long chat, chats without turns, null fields."""
    rng = np.random.default_rng(3)
    out = [(i, [("user", f"w{x} and more") for x in rng.integers(0, 3, rng.integers(0, 6))]) for i in range(150)]
    out += [(i, [("user", "hello"), ("bot", "hello to you")]) for i in range(70_000, 70_100)]
    out += [(200_000, [("user", f"turn {i % 7}") for i in range(300)]), (200_001, [("user", f"turn {i % 7}") for i in range(250)])]
    return out + [(300, None), (301, []), (302, [(None, None)]), (303, [("", "")]), (304, [("a", "bc")]), (305, [("ab", "c")]), (7, out[7][1])]


@pytest.mark.parametrize("turns_per_task", [10**6, 60])
def test_tree_equals_plain_walk(spark, conversations, turns_per_task):
    df = spark.createDataFrame([(*c, "x", 1, 2) for c in conversations], SCHEMA)
    assert rows(prefix_tree(df, turns_per_task)) == expected(conversations)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
