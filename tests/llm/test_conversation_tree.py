"""The tree of shared beginnings against a plain version, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from content_lake.llm import conversation_tree

TURNS = "conv_id long, position long, role string, text string, ending string, path string"


def plain_tree(talks: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv_id)
    name = {node: min(ids) for node, ids in members.items()}
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    tree = {}
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if talks[i] == node)
        tree[name[node], len(node)] = (
            name[node[:-1]] if node else None, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        )
    return tree


def made_talks(rng: random.Random) -> dict[int, tuple]:
    """Made-up conversations: few different turns, many equal ones, some without turns and one very long."""
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hello", "grüße", "user", "long " * 50]))
    opening = [turn() for _ in range(3)]
    talks = {i: tuple(opening[: rng.randrange(4)] + [turn() for _ in range(rng.randrange(5))]) for i in rng.sample(range(-50, 200_000), 900)}
    talks |= {300_000 + i: tuple(opening) for i in range(400)} | {400_000: (("user", "again"),) * 200}
    return talks


@pytest.mark.parametrize("rows", [7, 100, 100_000])
def test_tree_matches_a_plain_version(spark, monkeypatch, rows):
    monkeypatch.setattr(conversation_tree, "ROWS", rows)  # few rows a task: beginnings reach over many tasks
    talks = made_talks(random.Random(rows))
    # an empty text stands for a null one in half the rows
    turns = [(i, k, role or None, text or (None if i % 2 else ""), "x", "y") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    turns += [(i, None, None, None, None, None) for i, talk in talks.items() if not talk] + [(None, 1, "user", "nobody's", "x", "y")]
    random.Random(1).shuffle(turns)
    got = conversation_tree.tree_report(spark.createDataFrame(turns, TURNS).repartition(5)).collect()
    found = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in got}
    assert len(found) == len(got)
    assert found == plain_tree(talks)


def test_no_conversations_give_no_nodes(spark):
    assert conversation_tree.tree_report(spark.createDataFrame([], TURNS)).count() == 0
    alone = conversation_tree.tree_report(spark.createDataFrame([(5, None, None, None, None, None)], TURNS)).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"], r["saved_tokens"]) for r in alone] == [(5, 0, 1, 1, 0)]
