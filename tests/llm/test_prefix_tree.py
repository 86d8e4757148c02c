"""The conversation tree against a plain enumeration of all beginnings. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from paddock.llm.prefix_tree import prefix_tree, with_turns

ROWS = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, depth INT, name STRING"


def plain_tree(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(ends[n]).encode()).hexdigest())
        for n in members
    )


def some_conversations():
    draw = random.Random(9)
    turns = [("user", "hi there"), ("assistant", "hello"), ("user", None), (None, "a  b c"), ("", "a  b c")]
    found = [(draw.randint(0, 10**6), draw.choices(turns, k=draw.randint(0, 6))) for _ in range(300)]
    long = [("user", f"turn {i}") for i in range(150)]
    found += [(2_000_000 + i, long[: 10 * i]) for i in range(16)]  # a conversation stored again as it grows
    return found + [(3_000_000 + i, turns[:3]) for i in range(700)] + [(1, None), (2, [])]


@pytest.mark.parametrize("runs", [1, 7])
def test_the_tree_equals_all_beginnings(spark, runs):
    conversations = some_conversations()
    rows = spark.createDataFrame([(c, t, 1, "x") for c, t in conversations], ROWS)
    settings = {"spark.sql.shuffle.partitions": str(runs), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = sorted(tuple(r) for r in prefix_tree(rows).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == plain_tree(conversations)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], ROWS)).count() == 0


def test_turns_are_ordered_with_nulls_first(spark):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, turns INT"
    rows = [(5, 2, "user", "c", 0), (5, None, None, "a", 0), (5, 1, "user", None, 0), (5, 1, "user", None, 0), (None, 1, "user", "x", 0)]
    (got,) = with_turns(spark.createDataFrame(rows, schema)).collect()
    assert (got.conv_id, [tuple(t) for t in got.turns]) == (5, [("", "a"), ("user", ""), ("user", ""), ("user", "c")])
