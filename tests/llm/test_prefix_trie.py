"""The prefix trie against a plain one built of dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from caseledger.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, own in sorted(turns.items()):
        path = tuple((role, text) for _, _, role, text in sorted(own))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
    out = []
    for node, convs in members.items():
        subtree = [p for p in members if p[: len(node)] == node]
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(below[node]), sum(not below[p] for p in subtree),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p), hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(out)


def found(spark, rows, ids=None):
    others = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), others).collect()))


@pytest.mark.parametrize("part", [1024, 3])
def test_random_conversations(spark, monkeypatch, part):
    """Few different turns, copies, gaps, ties, nulls and conversations longer than a part."""
    monkeypatch.setattr(trie, "PART", part)
    deal = random.Random(part)
    rows = []
    for conv in range(-3, 70):
        for turn in range(deal.choice([1, 2, 4, 7, 9])):
            text = deal.choice(["a", "a", "a", "é b", None, ""]) if conv % 3 else "same"
            rows.append((conv * 11, deal.choice([turn, turn, turn, 2, None]), deal.choice(["user", "user", None]), text, "x"))
    deal.shuffle(rows)
    rows.append((None, 0, "user", "a", "x"))
    assert found(spark, rows, [5, 5, 11, None, 700_000]) == plain_trie(rows, [5, 11, 700_000])


def test_no_conversation_and_no_turn(spark):
    assert found(spark, []) == []
    assert found(spark, [], [8, 7]) == plain_trie([], [7, 8])
