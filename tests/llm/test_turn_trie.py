"""The conversation trie against a direct count of every opening.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from trafficlab.llm import turn_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node),
             hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode())
             .hexdigest()) for node, ids in members.items()}


def table(spark, conversations):
    rows = [(i, k, role or None, text or None) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    # A missing number stands first; a row without an id takes no part.
    rows = [(i, k or None, role, text) for i, k, role, text in rows] + [(None, 0, "user", "a row without an id")]
    return spark.createDataFrame(rows, TURNS).selectExpr("*", "'clash' AS path", "0 AS node").repartition(3)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    words = ["", "hi", "é中", "hello there", "x" * 5000]
    made = {i: [(rng.choice(["user", "assistant", ""]), rng.choice(words)) for _ in range(rng.randint(0, 5))]
            for i in range(400)}
    made |= {i: [("user", "hi"), ("assistant", "the same answer")] for i in range(1000, 1300)}
    made |= {i: [("user", "hi"), ("assistant", f"answer {i}")] for i in range(2000, 2200)}
    made[5000] = [("user", "hi")] + [("assistant", "again")] * 3000
    return made


@pytest.mark.parametrize("block", [1, 7, 2_048])
def test_trie_equals_a_direct_count(spark, conversations, block):
    made = {i: turns for i, turns in conversations.items() if i < 5000}
    members = spark.createDataFrame([(i,) for i in made], "conv_id long")
    got = turn_trie.trie_report(table(spark, made), members, block).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(made)


def test_a_very_long_conversation(spark, conversations):
    got = turn_trie.conversation_trie(table(spark, conversations)).nodes.where("depth > 5").collect()
    assert sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_leaves) for r in got) == [
        (depth, 5000, 5000, 1, 1) for depth in range(6, 3002)]


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b")]
    got = turn_trie.trie_report(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in got} == expected({1: [("user", "b")] * 2, 2: [("user", "b")]})


def test_no_conversations(spark):
    assert turn_trie.trie_report(spark.createDataFrame([], TURNS)).count() == 0
