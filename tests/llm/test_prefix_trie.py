"""The tree of beginnings against one built in plain Python, on made-up turns."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from panorama.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_tree(conversations):
    """All nodes of conversations, given as {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        path = tuple(conversations[conv_id])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    return {
        (
            ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path],
            saved[path], hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(path)).encode()).hexdigest(),
        )
        for path, ids in members.items()
    }


@pytest.mark.parametrize("stretch", [prefix_trie.STRETCH, 3])
def test_tree_equals_a_plain_one(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "IDS_JOINED", 4)
    rng = np.random.default_rng(3)
    conversations = {
        int(i): [(("user", "bot")[nth % 2], "é" * int(rng.integers(0, 3))) for nth in range(rng.integers(0, 16))]
        for i in rng.permutation(60)
    }
    conversations |= {100 + i: [("user", "hi")] * 20 for i in range(9)} | {200: [("user", "hi")] * 45}
    rows = [(i, nth * 5, *turn, "x", "y") for i, turns in conversations.items() for nth, turn in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")
    found = [tuple(row) for row in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)


def test_nulls_ties_and_no_turns(spark):
    rows = [
        (1, None, None, "first", None, None), (1, 3, "b", None, None, None), (2, 3, "b", "", None, None),
        (2, None, "", "first", None, None), (3, 5, "x", "y", None, None), (3, 5, "x", "z", None, None),
        (4, 5, "x", "z", None, None), (4, 5, "x", "y", None, None), (None, 1, "x", "y", None, None),
    ]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row["conv_id"], row["depth"], row["n_convs"]) for row in found) == [
        (1, 0, 4), (1, 1, 2), (1, 2, 2), (3, 1, 2), (3, 2, 2),
    ]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
