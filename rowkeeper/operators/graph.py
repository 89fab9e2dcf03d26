"""Graphs held as edge tables: reachability, levels and connected groups.

Each algorithm is a short loop of joins and aggregations over the whole edge
table; the loop runs as many times as the graph is deep (not as it is
large). Closure and levels checkpoint each round's new rows once and return
the union of the rounds; connected groups checkpoint the links of each
round. Plans stay short and a lost executor costs at most one round. All joins
go by shuffle: tables that are broadcast in every round pile up in the
driver's memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.session import cut_lineage


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that must not broadcast either side."""
    return df.hint("merge")


def closure(edges: DataFrame, part: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (src, dst) pair joined by a path, with the least number of edges.

    Breadth first: each round extends the newest pairs by one edge and keeps
    the pairs not seen before.
    """
    e = edges.select(*part, src, dst).distinct()
    e = cut_lineage(e)
    parts = [cut_lineage(e.withColumn("depth", F.lit(1)))]
    frontier = parts[0]
    depth = 1
    while True:
        depth += 1
        step = (frontier.select(*part, F.col(src).alias("_a"), F.col(dst).alias("_m"))
                .join(_shuffled(e.select(*part, F.col(src).alias("_m"), F.col(dst).alias("_b"))), [*part, "_m"])
                .select(*part, F.col("_a").alias(src), F.col("_b").alias(dst)).distinct())
        known = reduce(DataFrame.unionByName, parts).select(*part, src, dst)
        new = cut_lineage(step.join(_shuffled(known), [*part, src, dst], "left_anti").withColumn("depth", F.lit(depth)))
        if new.isEmpty():
            break
        parts.append(new)
        frontier = new
    # each round's pairs are written once; the union of the parts is the closure
    return reduce(DataFrame.unionByName, parts)


def levels(nodes: DataFrame, edges: DataFrame, part: list[str], node: str = "node", src: str = "src",
           dst: str = "dst") -> DataFrame:
    """Level of every node: 0 without out-edges, else 1 + the greatest level of
    the nodes it points to; null on a cycle or when a cycle is reachable."""
    n = nodes.select(*part, node).distinct()
    e = cut_lineage(edges.select(*part, src, dst).distinct())
    outdeg = e.groupBy(*part, F.col(src).alias(node)).agg(F.count(F.lit(1)).alias("_out"))
    parts = [cut_lineage(n.join(_shuffled(outdeg), [*part, node], "left_anti").withColumn("level", F.lit(0)))]
    while True:
        lv = reduce(DataFrame.unionByName, parts)
        reach = (e.join(_shuffled(lv.select(*part, F.col(node).alias(dst), "level")), [*part, dst])
                 .groupBy(*part, F.col(src).alias(node))
                 .agg(F.count(F.lit(1)).alias("_done"), F.max("level").alias("_top")))
        ready = (reach.join(_shuffled(outdeg), [*part, node]).filter(F.col("_done") == F.col("_out"))
                 .join(_shuffled(lv.select(*part, node)), [*part, node], "left_anti")
                 .select(*part, node, (F.col("_top") + 1).alias("level")))
        ready = cut_lineage(ready)
        if ready.isEmpty():
            break
        parts.append(ready)
    lv = reduce(DataFrame.unionByName, parts)
    return n.join(_shuffled(lv), [*part, node], "left").select(*part, node, F.col("level").cast("int"))


def circular_groups(nodes: DataFrame, edges: DataFrame, part: list[str], node: str = "node", src: str = "src",
                    dst: str = "dst") -> DataFrame:
    """For every node, ``group_node``: the smallest node of those that it reaches and that reach it.

    Nodes that no circle leads to, or that lead to none, are trimmed first;
    they are groups of their own. In what is left, each node learns the
    smallest node that reaches it. A node that learns only itself begins a
    group: the nodes that learned it and lead back to it. Such groups are
    taken out, and the rest is looked at again.
    """
    keys = [*part, node]
    n = cut_lineage(nodes.select(*keys).distinct())
    e = cut_lineage(edges.select(*part, src, dst).where(F.col(src) != F.col(dst)).distinct())

    def between(some: DataFrame, e: DataFrame) -> DataFrame:
        """The edges with both ends in ``some``."""
        for end in (src, dst):
            e = e.join(_shuffled(some.select(*part, F.col(node).alias(end))), [*part, end], "left_semi")
        return cut_lineage(e.select(*part, src, dst))

    left = n
    for a, b in ((src, dst), (dst, src)):
        left = cut_lineage(levels(left, e, part, node, a, b).where("level IS NULL").select(*keys))
        e = between(left, e)
    found = []
    while not left.isEmpty():
        learned = left.withColumn("group_node", F.col(node))
        while True:  # each node takes the smallest of what it and the nodes before it learned
            passed = e.join(_shuffled(learned.withColumnRenamed(node, src)), [*part, src]).select(*part, F.col(dst).alias(node), "group_node")
            new = cut_lineage(learned.unionByName(passed).groupBy(*keys).agg(F.min("group_node").alias("group_node")))
            settled = new.join(_shuffled(learned), [*keys, "group_node"], "left_anti").isEmpty()
            learned = new
            if settled:
                break
        group = newest = cut_lineage(learned.where(F.col(node) == F.col("group_node")))
        while not newest.isEmpty():  # back from each group's first node, among those that learned it
            before = e.join(_shuffled(newest.withColumnRenamed(node, dst)), [*part, dst]).select(*part, F.col(src).alias(node), "group_node").distinct()
            newest = cut_lineage(before.join(_shuffled(learned), [*keys, "group_node"], "left_semi").join(_shuffled(group), keys, "left_anti"))
            group = group.unionByName(newest)
        found.append(group)
        left = cut_lineage(left.join(_shuffled(group), keys, "left_anti"))
        e = between(left, e)
    groups = reduce(DataFrame.unionByName, found) if found else n.limit(0).withColumn("group_node", F.col(node))
    return n.join(_shuffled(groups), keys, "left").select(*keys, F.coalesce("group_node", node).alias("group_node"))


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of nodes, from links between two nodes each.

    Returns (node, label = the smallest node of its group) for every node in a
    link. A link points from the larger node to the smaller. In each round it
    is turned to what its smaller end points to, then all that a node points
    to is tied to the smallest of these. In the end every link points to the
    smallest node of its group.
    """
    a, b = links.columns
    ties = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
    ends = ties = cut_lineage(ties.distinct())
    ties = ties.where("node != label")
    smallest = F.min("label").over(Window.partitionBy("node"))
    while True:
        lower = ties.groupBy(F.col("node").alias("label")).agg(F.min("label").alias("_low"))
        turned = ties.select("node", "label").join(_shuffled(lower), "label", "left") \
            .select("node", F.coalesce("_low", "label").alias("label"), F.col("_low").isNotNull().alias("moved"))
        tied = turned.withColumn("_low", smallest).withColumn("moved", F.col("moved") | (F.col("label") != F.col("_low")))
        both = F.array(F.struct("node", F.col("_low").alias("label")), F.struct(F.col("label").alias("node"), F.col("_low").alias("label")))
        ties = cut_lineage(tied.select(F.inline(both), "moved").where("node != label").groupBy("node", "label").agg(F.max("moved").alias("moved")))
        if not ties.agg(F.max("moved")).first()[0]:
            break
    # the smallest nodes are labels of their own
    return ties.select("node", "label").union(ties.select("label", "label")).union(ends.where("node = label")) \
        .groupBy("node").agg(F.min("label").alias("label"))


def connected_groups(links: DataFrame, node: str = "node", group: str = "group_key") -> DataFrame:
    """Connected groups of nodes linked through shared group keys.

    ``links`` pairs a node with a key it holds (an address, a phone number);
    nodes holding one key are linked, and links chain. No pair of nodes is
    ever formed: every node is linked to the smallest that holds its key.
    Returns (node, label = the smallest node of its group).
    """
    lk = cut_lineage(links.select(node, group).distinct())
    per_key = lk.groupBy(group).agg(F.min(node).alias("_first"))
    ties = lk.join(_shuffled(per_key), group, "left").select(node, F.coalesce("_first", node).alias("_first"))
    return linked_groups(ties).withColumnRenamed("node", node)
