"""The conversation trie against one built node by node; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from starloom.llm import conversation_trie
from starloom.llm.conversation_trie import trie_nodes

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:len(node)] == node] for node in members}

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return (len(members[node]) - 1) * words + sum(map(saved, children[node]))

    found = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                   leaves(node), saved(node), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block,part", [(1 << 19, 2048), (3, 2), (40, 3)])
def test_trie_equals_one_built_node_by_node(spark, monkeypatch, block, part):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversation_trie, "PART_IDS", part)
    dice = random.Random(block)
    turns = [("user", "hello there"), ("assistant", "good  day\tto you"), ("user", ""), ("", "é ü x")]
    conversations = {i * 7 % 401: [dice.choice(turns) for _ in range(dice.choice([0, 1, 2, 3, 3, 9]))] for i in range(300)}
    conversations |= {1000 + i: turns[:3] for i in range(40)}           # a large group of equal ones
    conversations[2000] = [turns[0]] * 60
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        data = spark.createDataFrame(rows_of(conversations), SCHEMA)
        ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
        found = [tuple(r) for r in trie_nodes(data, ids).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found))
    assert set(found) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "a", "x"), (2, 1, "", "", "x"), (None, 0, "user", "a", "x"),
            (3, 5, "user", "a", "x"), (3, 5, "user", "a", "x")]
    found = [tuple(r) for r in trie_nodes(spark.createDataFrame(rows, SCHEMA)).collect()]
    a, none = ("user", "a"), ("", "")
    assert set(found) == expected({1: [none, a], 2: [none], 3: [a, a]})
    assert trie_nodes(spark.createDataFrame([], SCHEMA)).collect() == []
