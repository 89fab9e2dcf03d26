"""Groups of linked nodes, and their order, against plain reachability."""

import os
import random

import pytest

from rowkeeper.operators.graph import circular_groups, closure, connected_groups, levels, linked_groups
from rowkeeper.plans import definition_jobs


@pytest.fixture
def no_broadcast(spark):
    """Any table that is broadcast, and so held by the driver, is an error."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def reachable(edges, start):
    seen, todo = {start}, [start]
    while todo:
        new = edges.get(todo.pop(), set()) - seen
        seen |= new
        todo += new
    return seen


def test_groups_equal_mutual_reachability(spark):
    rng = random.Random(13)
    nodes, pairs = [], set()
    for p, (n, m) in enumerate([(12, 14), (15, 18), (8, 0), (10, 40)]):
        nodes += [(p, i) for i in range(n)]
        pairs |= {(p, rng.randrange(n), rng.randrange(n)) for _ in range(m)}
    edges = {}
    for p, a, b in pairs:
        edges.setdefault((p, a), set()).add((p, b))
    far = {x: reachable(edges, x) for x in nodes}
    want = {x: min(y[1] for y in far[x] if x in far[y]) for x in nodes}
    got = circular_groups(spark.createDataFrame(nodes, "p int, node int"), spark.createDataFrame(sorted(pairs), "p int, src int, dst int"), ["p"])
    assert {(r.p, r.node): r.group_node for r in got.collect()} == want


def test_deploy_groups_follow_their_references(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r[:3]: r for r in definition_jobs.deploy_groups(spark, folder).collect()}
    order = {r[:3]: r.level for r in definition_jobs.deploy_order(spark, folder).collect()}
    assert rows.keys() == order.keys()
    needed = {}
    for s, d, a, b, _ in definition_jobs.definition_dependencies(spark, folder).collect():
        one, other = rows[s, d, a], rows[s, d, b]
        if one.group_name != other.group_name:
            needed[one[:2] + (one.group_name,)] = max(needed.get(one[:2] + (one.group_name,), 0), other.level + 1)
    for key, r in rows.items():
        assert r.level == needed.get(key[:2] + (r.group_name,), 0)
        assert order[key] is None or (order[key] == r.level and r.group_size == 1)


def test_linked_accounts_are_not_held_by_the_driver(spark, no_broadcast):
    links = spark.createDataFrame([(i, f"k{j}") for i in range(40) for j in (i // 2, 100 + i // 3)], "node long, group_key string")
    assert {r.node: r.label for r in connected_groups(links).collect()} == {i: i // 6 * 6 for i in range(40)}


def test_long_chains_are_grouped(spark):
    order = random.Random(5).sample(range(600), 600)
    pairs = [(a, b) for k, (a, b) in enumerate(zip(order, order[1:])) if k % 200 != 199] + [(700, 700)]
    want = {x: min(order[k // 200 * 200:k // 200 * 200 + 200]) for k, x in enumerate(order)} | {700: 700}
    assert {r.node: r.label for r in linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()} == want
    keys = spark.createDataFrame([(x, k) for k, pair in enumerate(pairs) for x in pair], "node long, group_key long")
    assert {r.node: r.label for r in connected_groups(keys).collect()} == want


def test_references_are_not_held_by_the_driver(spark, no_broadcast):
    edges = spark.createDataFrame([(0, 1, 2), (0, 2, 1), (0, 2, 3), (0, 3, 4)], "p int, src int, dst int")
    nodes = spark.createDataFrame([(0, i) for i in range(1, 6)], "p int, node int")
    assert {r.node: r.group_node for r in circular_groups(nodes, edges, ["p"]).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    assert {r.node: r.level for r in levels(nodes, edges, ["p"]).collect()} == {1: None, 2: None, 3: 1, 4: 0, 5: 0}
    assert closure(edges, ["p"]).count() == 9


def test_deploy_groups_are_not_held_by_the_driver(spark, data_dir, no_broadcast):
    assert definition_jobs.deploy_groups(spark, os.path.join(data_dir, "sf0.001")).count()
