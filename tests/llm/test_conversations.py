"""The tree of conversation beginnings against a plain dictionary of all prefixes. The turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from auditflow.llm import conversations


def brute_tree(rows, everyone=()):
    turns = defaultdict(list, {c: [] for c in everyone})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(x[2:] for x in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for c, t in whole.items():
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    out = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(own) if whole[c] == node)
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                    sum(not any(y[:-1] == x for y in members if y) for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns():
    """Short and long conversations with common beginnings, copies, ties, repeated rows and nulls."""
    rnd = random.Random(5)
    rows = []
    for conv in range(40):
        for turn in range(rnd.choice([1, 2, 3, 9, 17, 30])):
            rows.append((conv * 3000, turn, "user", rnd.choice(["yes", "no"]) if turn > 3 else "hello"))
    rows += [(7, t, "user", "é" * 3000) for t in range(3)] + [(8, t, "user", "é" * 3000) for t in range(3)]
    rows += [(9, 1, "b", "x"), (9, 1, "a", "y"), (9, 1, "a", "y"), (9, None, "c", None), (10, None, None, ""), (None, 1, "a", "lost")]
    return rows + rows[:2]


SCHEMA = "conv_id bigint, turn bigint, role string, text string, slot int, place string"


def tree(spark, rows, everyone=None):
    turns = conversations.in_order(spark.createDataFrame([(*r, 1, "z") for r in rows], SCHEMA).repartition(3))
    found = conversations.prefix_tree(turns, everyone)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return sorted((tuple(r) for r in found.select(*names).collect()), key=str)


def test_tree_equals_all_prefixes(spark):
    rows = made_up_turns()
    assert tree(spark, rows) == brute_tree(rows)


def test_conversation_of_several_slots(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SLOT_BITS", 2)
    rows = made_up_turns()
    assert tree(spark, rows) == brute_tree(rows)


def test_conversations_without_turns(spark):
    everyone = spark.createDataFrame([(5,), (2,), (3,)], "conv_id bigint")
    assert tree(spark, [(5, 0, "user", "hi")], everyone) == brute_tree([(5, 0, "user", "hi")], [5, 2, 3])
    assert tree(spark, [], everyone) == brute_tree([], [5, 2, 3])
    assert tree(spark, []) == []


@pytest.mark.parametrize("turn", [None, 0])
def test_one_turn(spark, turn):
    assert len(tree(spark, [(1, turn, None, None)])) == 2
