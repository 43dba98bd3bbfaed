"""The prefix tree equals one built from plain Python tuples. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from threadpulse.llm import conversation_trie
from threadpulse.llm.conversation_trie import prefix_tree, with_turn_ids
from threadpulse.llm.radix_tree import DirectLayout, IndexedLayout, RadixTree, SortedLayout

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def plain_tree(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("tree_rows", [1, 5, 20_000])
def test_nodes_equal_a_plain_tree_however_keys_are_dealt(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(conversation_trie, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(conversation_trie, "RUN", 10)
    draw, conversations = random.Random(7), {}
    for conv_id in range(60):  # few different turns, so that beginnings are shared; a third are copies
        turns = tuple((draw.choice(["user", "", "bot"]), draw.choice(["", "hi", "日本", "hello"])) for _ in range(draw.randrange(5)))
        conversations[conv_id] = (("user", "x" * 3000), ("bot", "y")) if conv_id % 3 == 0 else turns
    conversations[60] = (("user", "x" * 3000),) * 40  # a long one
    rows = [(c, t if t else None, role or None, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(with_turn_ids(spark.createDataFrame(rows, TURNS)), ids).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_tree(conversations)


def test_repeated_turns_count_and_an_empty_table_has_no_nodes(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a", "")] * 2 + [(2, 0, "user", "a", ""), (None, 0, "user", "b", "")], TURNS)
    found = {(r.conv_id, r.depth): r for r in prefix_tree(with_turn_ids(rows)).collect()}
    assert found.keys() == {(1, 0), (1, 1), (1, 2)} and found[1, 1].saved_tokens == 1
    assert prefix_tree(with_turn_ids(rows.where("false"))).count() == 0


def test_nodes_change_their_layout_as_they_grow():
    tree, layouts = RadixTree(), []
    keys = [bytes([k * 101 % 256, 7, k % 3]) for k in range(256)]
    for key in keys:
        tree.insert(key, key)
        layouts.append((type(tree.root.children), getattr(tree.root.children, "room", None)))
    assert layouts[3] == (SortedLayout, 4) and layouts[15] == (SortedLayout, 16)
    assert layouts[47][0] is IndexedLayout and layouts[255][0] is DirectLayout
    assert [node.path for node in tree.root.children] == sorted(keys)  # one node for each path
    tree.insert(b"\x05\x07", b"")
    assert tree.root.children.get(5).path == b"\x05\x07" and tree.root.children.get(5).value == b""
