"""The conversation trie against a plain dictionary of prefixes, over made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm import conversation_trie

KIND = "conv_id bigint, turn bigint, role string, text string, depth string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    leaves, kept = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        kept[node] = sum(kept[child] for child in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), leaves[node], kept[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items())


def chats() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    opening = [("user", f"é{k}") for k in range(40)]
    rows = {k: [("user", rng.choice("ab")) for _ in range(rng.randint(0, 6))] for k in range(-5, 150)}
    rows |= {k: [*opening, ("user", str(k % 7))] for k in range(200, 230)}  # a long shared opening
    rows |= {k: opening[:20] for k in range(300, 320)}  # copies that end where others go on
    return rows | {400: [("user", "")], 401: [("", "user")], 402: [("us", "er")], 403: [("user", "x" * 2_000_000)]}


@pytest.mark.parametrize("most", [3, 200, 100_000])
def test_nodes_equal_those_of_a_dictionary(spark, most):
    conversations = chats()
    rows = [(key, turn, role or None, text or None, "x", "y") for key, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", "x", "y")], KIND).repartition(4)
    named = spark.createDataFrame([(key,) for key in [*conversations, 7, None]], "conv_id bigint")
    found = conversation_trie.conversation_trie(turns, named, most)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == expected(conversations)


def test_copies_of_a_conversation_are_digested_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turns = spark.range(100).selectExpr("id AS conv_id", "null AS turn", "'user' AS role", "string(id div 60) AS text")
        found = conversation_trie.conversation_trie(turns)
        assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == expected({k: [("user", str(k // 60))] for k in range(100)})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], KIND)).count() == 0
