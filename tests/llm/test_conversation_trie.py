"""The prefix trie against brute force on small tables. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from docshift.llm.conversation_trie import conversation_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for name, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(name)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(name)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, names in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(names) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (
            names[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(names),
            len(children[node]) if node in children else 0,
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest(),
        )
        for node, names in members.items()
    }


@pytest.mark.parametrize("band", [2, 32])
def test_every_node_of_the_trie(spark, band):
    draw = np.random.default_rng(band)
    conversations = {
        int(i): [("user", str(w) * 2 + " b") for w in draw.integers(0, 2, n)] for i, n in enumerate(draw.integers(0, 7, 60))
    }
    conversations |= {i: [("user", "hello there"), ("bot", "")] for i in range(500, 1400)}
    conversations |= {2000: [("user", f"turn {i % 3}") for i in range(40)], 2001: [("user", f"turn {i % 3}") for i in range(37)]}
    conversations |= {2002: [("", ""), ("bot", "a  b\tc")], 2003: [("u", "ser"), ("us", "er")], 2004: [("us", "er"), ("u", "ser")]}
    rows = [
        (c, None if t == 0 else t, role or None, text or None, 0)
        for c, turns in conversations.items()
        for t, (role, text) in enumerate(turns)
    ]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, names, band=band).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(turns).collect() == []
