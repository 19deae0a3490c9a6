"""The prefix trie against one built from dictionaries. All turns are made up."""

from collections import defaultdict

import numpy as np
import pytest

from wordloom.llm.conversation_trie import SlotTable, build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    """Short conversations over few texts, so that many begin alike."""
    rng = np.random.default_rng(5)
    turns = []
    for conv in range(60):
        for turn in range(rng.integers(1, 7)):
            turns.append((conv, turn, "user" if turn % 2 else None, ["hi", "élan", "", None][rng.integers(0, 4)], "clash"))
    turns += [(conv, turn, "user", "again", "clash") for conv in range(100, 130) for turn in range(5)]  # copies
    turns += [(200, turn, "user", "again" if turn < 30 else f"text {turn}", "clash") for turn in range(40)]  # a long one
    return turns + [(201, None, "user", "first", "clash"), (201, 0, "user", "second", "clash"), (201, 0, "user", "second", "clash"),
                    (None, 1, "user", "of no conversation", "clash")]


def expected_nodes(turns, ids):
    paths = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        paths[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        repeated = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += repeated
    return sorted((len(n), min(c), min(members[n[:-1]]) if n else -1, len(c), children[n], leaves[n], saved[n]) for n, c in members.items())


@pytest.mark.parametrize("stretch,rows", [(4096, 1 << 17), (4, 20)])
def test_trie_equals_dictionaries(spark, stretch, rows):
    turns, ids = made_up_turns(), [3, 500]
    trie = build_trie(spark.createDataFrame(turns, SCHEMA).repartition(6), spark.createDataFrame([(i,) for i in ids], "conv_id long"), stretch, rows)
    got = [(r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
           for r in trie.nodes.collect()]
    assert sorted(got) == expected_nodes(turns, ids)
    ends = {r.conv_id: r.depth for r in trie.ends.collect()}
    assert ends[500] == 0 and ends[200] == 40 and ends[100] == 5 and len(ends) == 60 + 30 + 3


def test_no_turns_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_slots_are_minimal_and_shared_by_equal_keys():
    rng = np.random.default_rng(1)
    low, high = rng.integers(0, 40, 5000).astype(np.uint64), rng.integers(0, 40, 5000).astype(np.uint64)
    table = SlotTable(low, high)
    assert len(table) == len(set(zip(low.tolist(), high.tolist())))
    assert set(table.slots.tolist()) == set(range(len(table)))
    assert (table.keys[0][table.slots] == low).all() and (table.keys[1][table.slots] == high).all()
