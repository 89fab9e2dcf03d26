"""The conversation trie against dictionaries of all beginnings; the turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from rowkeeper.llm.prefix_trie import prefix_trie
from rowkeeper.llm.ship import ship_library


def plain_trie(turns, conversations):
    own = {c: [] for c in conversations}
    for c, t, role, text in turns:
        own.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    nodes, children = defaultdict(list), defaultdict(int)
    for c, v in own.items():
        for d in range(len(v) + 1):
            nodes[tuple(v[:d])].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for n in nodes:
        if n:
            children[n[:-1]] += 1
    for n, m in nodes.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += children[n] == 0
            saved[n[:d]] += (len(m) - 1) * len(n[-1][1]) if n else 0
    return {(min(m), len(n)): (min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(own[c]) == len(n)).encode()).hexdigest()) for n, m in nodes.items()}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_trie_equals_all_beginnings(spark, coalesce):
    rng = random.Random(6)
    turns = [(c, rng.choice([None, *range(9)]), rng.choice(["user", None]), rng.choice(["a", "bb", "", None]))
             for c in range(1, 400) for _ in range(rng.choice([1, 2, 3, 6]))]
    turns += [(c, i, "user", "same") for c in range(500, 700) for i in range(3)]  # a large group of copies
    turns += [(800, i, "user", "é" if i < 700 else "x") for i in range(900)] + [(801, i, "user", "é") for i in range(800)]
    df = ship_library(spark).createDataFrame([(*t, "extra") for t in turns] + [(None, 1, "user", "a", "extra")],
                                             "conv_id long, turn int, role string, text string, depth string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = prefix_trie(df, spark.createDataFrame([(0,), (3,), (900,), (None,)], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len({r[:2] for r in got})
    assert {r[:2]: tuple(r[2:]) for r in got} == plain_trie(turns, [0, 3, 900])


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(ship_library(spark).createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
