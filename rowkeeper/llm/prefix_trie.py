"""Conversations that begin alike, as a trie with totals for each of its branches.

A node stands for the turns with which some conversations begin. Totals over
a node's branch come from a centroid decomposition of the trie: in each round
every component gives up one node, chosen so that no part left has more than
half of the component. What lay below that node in the component is added up
once and credited to the nodes from it to the component's top. So a few
rounds are enough, whether the trie is one long chain or one node with a
million branches; components that became small are finished in one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.running import running_totals, spread_rows
from rowkeeper.session import bounded_broadcast, cut_lineage

#: Components of at most so many nodes are split further in one task.
SMALL = 1_000
#: Most large components that are sent to every task; more are joined by a shuffle.
MAX_BROADCAST = 200_000
#: The digest of a node at which no conversation ends.
NO_ENDS = hashlib.sha256().hexdigest()

# A node is written as (conv_id, depth): the smallest conversation that runs through it, and how many turns it is deep.


def shared_paths(turns: DataFrame) -> DataFrame:
    """For each turn of each conversation the node it leads to: ``conv``, ``depth``, ``at`` (the node's smallest
    conversation), ``up`` (that of the node above, null on the first turn) and ``chars`` (of the turn's text)."""
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    key, order = ["conv"], ["turn", "role", "text"]
    rows = running_totals(spread_rows(turns, key, order), key, order, {"depth": ("sum", F.lit(1))})
    # a beginning is told from others by the hashes of its numbered turns, taken together
    marks = {f"mark{i}": ("xor", F.xxhash64(F.lit(i), "depth", "role", "text")) for i in (0, 1)}
    rows = running_totals(rows, key, order, marks).select("conv", "depth", "mark0", "mark1", F.length("text").alias("chars"))
    rows = cut_lineage(rows)
    node = ["depth", "mark0", "mark1"]
    first = rows.groupBy(*node).agg(F.min("conv").alias("at"))
    paths = cut_lineage(rows.join(first, node).select("conv", "depth", "at", "chars"))
    above = paths.select("conv", (F.col("depth") + 1).alias("depth"), F.col("at").alias("up"))
    return cut_lineage(paths.join(above, ["conv", "depth"], "left"))


def add_up_component(above: list[int], values: list[list[int]]) -> list[list[int]]:
    """The sums of ``values`` over each node of one component and all below it, by centroid decomposition.

    Nodes are numbered from the top down; ``above`` gives the node above each, -1 for the top.
    """
    totals, parts = [[0] * len(v) for v in values], [list(range(len(above)))]
    while parts:
        part = parts.pop()
        size = dict.fromkeys(part, 1)
        for i in reversed(part[1:]):
            size[above[i]] += size[i]
        # nodes with more than half of the component below them are a chain; the centroid is its end
        centroid = next(i for i in reversed(part) if 2 * size[i] > len(part))
        home, new = {centroid: centroid}, {}
        for i in part:
            if i != centroid:
                up = home.get(above[i])
                if up is not None:
                    home[i] = i if up == centroid else up
                new.setdefault(home.get(i, -1), []).append(i)
        for v, t in zip(values, totals):
            below, i = sum([v[k] for k in home]), centroid
            while i in size:
                t[i] += below
                i = above[i]
        parts += new.values()
    return totals


def _add_up_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole components in order of (top, top_depth, depth), with the sums of all their nodes."""

    def done(rows: list[tuple]) -> pa.RecordBatch:
        number = {r[2:4]: i for i, r in enumerate(rows)}
        above = [-1, *[number[r[4], r[3] - 1] for r in rows[1:]]]
        totals = add_up_component(above, [list(v) for v in list(zip(*rows))[5:]])
        return pa.RecordBatch.from_arrays([*map(pa.array, list(zip(*rows))[2:4]), *map(pa.array, totals)], names)

    rows, names = [], []
    for batch in batches:
        names, found = batch.schema.names[2:4] + batch.schema.names[5:], []
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if rows and rows[0][:2] != row[:2]:
                found.append(done(rows))
                rows = []
            rows.append(row)
        yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else []
    if rows:
        yield done(rows)


def branch_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """The sums of ``values`` over each node and all below it, by centroid decomposition.

    ``nodes`` (conv_id, depth, parent_conv_id, size, values) are one tree with
    a node of depth 0 on top; ``size`` counts the nodes of a node's branch.
    ``paths`` tells of every conversation which node it passes at each depth,
    as :func:`shared_paths` gives it, with the top's conversation as ``up`` of
    depth 1. Components of more than ``SMALL`` nodes are split by joins over
    all tasks, all of them in each round; the others are done where they lie.
    """
    top, node = ["top", "top_depth"], ["conv_id", "depth"]
    root = nodes.where("depth = 0").select("conv_id").first()
    if root is None:
        return nodes.select(*node, *values)
    left, credits, small = nodes.withColumns({"top": F.lit(root["conv_id"]), "top_depth": F.lit(0).cast("bigint")}), [], []
    while True:
        # there are few large components: at most one for every SMALL nodes
        large = left.where((F.col("conv_id") == F.col("top")) & (F.col("depth") == F.col("top_depth")) & (F.col("size") > SMALL)) \
            .select(*top, F.col("size").alias("whole"))
        if large.isEmpty():
            small.append(left)
            break
        large = bounded_broadcast(large, MAX_BROADCAST)
        small.append(left.join(large, top, "left_anti"))
        left = left.join(large, top)
        # nodes with more than half of their component below them are a chain; the centroid is its end
        centroids = cut_lineage(left.where(2 * F.col("size") > F.col("whole")).groupBy(*top)
                                .agg(F.max_by(F.struct(*node, "size"), "depth").alias("c")))
        # a deeper node lies below the centroid if its conversation passes it; another lies above if the centroid's does
        deeper = F.col("depth") > F.col("c.depth")
        looked = left.join(bounded_broadcast(centroids, MAX_BROADCAST), top) \
            .withColumn("by", F.when(deeper, F.col("conv_id")).otherwise(F.col("c.conv_id"))) \
            .withColumn("on", F.when(deeper, F.col("c.depth") + 1).otherwise(F.col("depth")))
        passed = paths.select(F.col("conv").alias("by"), F.col("depth").alias("on"), "at", "up")
        chosen = (F.col("conv_id") == F.col("c.conv_id")) & (F.col("depth") == F.col("c.depth"))
        place = F.when(chosen, "centroid").when(deeper & (F.col("up") == F.col("c.conv_id")), "below") \
            .when(~deeper & ((F.col("depth") == 0) | (F.col("at") == F.col("conv_id"))), "above").otherwise("beside")
        placed = cut_lineage(looked.join(passed, ["by", "on"], "left").withColumn("place", place))
        sums = placed.where("place IN ('centroid', 'below')").groupBy(*top).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        credits.append(placed.where("place IN ('centroid', 'above')").join(sums, top)
                       .select(*node, *[F.col(f"_{v}").alias(v) for v in values]))
        below = F.col("place") == "below"
        left = placed.where("place != 'centroid'").select(
            *node, "parent_conv_id", F.when(F.col("place") == "above", F.col("size") - F.col("c.size")).otherwise(F.col("size")).alias("size"),
            *values, F.when(below, F.col("at")).otherwise(F.col("top")).alias("top"),
            F.when(below, F.col("on")).otherwise(F.col("top_depth")).alias("top_depth"))
    rest = reduce(DataFrame.unionByName, small).select(*top, *node, "parent_conv_id", *values)
    credits.append(rest.repartition(*top).sortWithinPartitions(*top, "depth")
                   .mapInArrow(_add_up_components, rest.select(*node, *values).schema))
    return reduce(DataFrame.unionByName, credits).groupBy(*node).agg(*[F.sum(v).alias(v) for v in values])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of (conv_id, depth, conv) become one row for each node of a batch, with its ids as text."""
    for batch in batches:
        node, depth, conv = [c.to_numpy() for c in batch.columns]
        starts = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (depth[1:] != depth[:-1])))[:len(node)])
        texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(starts, [*starts[1:], len(node)])]
        yield pa.RecordBatch.from_arrays([*[pa.array(c[starts]) for c in (node, depth, conv)], pa.array(texts, pa.string())],
                                         ["conv_id", "depth", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of (conv_id, depth, first) become one row for each node; only one digest is open at a time."""
    names, current, digest = ["conv_id", "depth", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for node, depth, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if (node, depth) == current:
                digest.update(b",")
            else:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (node, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], _DIGESTS)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*current, digest.hexdigest())))], _DIGESTS)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def end_digests(ends: DataFrame) -> DataFrame:
    """A digest of the conversations (``conv``) that end at each node (``conv_id``, ``depth``), in numeric order.

    Ids are joined to longer texts where they lie, so that the one task which
    must read all of a node's ids in a row has few rows to read.
    """
    node = ["conv_id", "depth"]
    joined = ends.select(*node, "conv").repartitionByRange(*node, "conv").sortWithinPartitions(*node, "conv") \
        .mapInArrow(_joined_ids, "conv_id bigint, depth bigint, first bigint, ids string")
    return joined.repartition(*node).sortWithinPartitions(*node, "first") \
        .mapInArrow(_digests, "conv_id bigint, depth bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, null first, then role and text; a
    null role or text is empty; other columns are not read. Rows without a
    ``conv_id`` are left out. ``conversations`` may name further ones
    (``conv_id``) that have no turn. Returns, for the empty beginning too:

    * ``conv_id``, the smallest conversation with this beginning, ``depth``,
      its number of turns, and ``parent_conv_id``, that of the beginning one turn shorter
    * ``n_convs``, conversations with it, ``n_children``, beginnings one turn
      longer, and ``n_leaves``, beginnings in its branch that none goes on from
    * ``saved_tokens``, what the branch saves if each beginning is kept once:
      the characters of its last turn for all conversations but one
    * ``ends_sha256``, a digest of the conversations that end here.

    No conversation at all gives no row.
    """
    paths = shared_paths(turns)
    lengths = paths.groupBy("conv").agg(F.max("depth").alias("length"), F.count_if(F.col("at") == F.col("conv")).alias("own"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv")).distinct()
        lengths = lengths.join(ids, "conv", "full_outer").na.fill(0, ["length", "own"])
    lengths = cut_lineage(lengths)
    root = lengths.agg(F.min("conv").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                       (F.sum("own") + 1).alias("size"), F.count_if(F.col("length") == 0).alias("ends")).where("n_convs > 0")
    top = F.lit((root.first() or {"conv_id": None})["conv_id"]).cast("bigint")
    # the part of a branch that a conversation is the first to enter counts once, with that conversation
    new = F.when(F.col("conv") == F.col("at"), F.col("length") - F.col("depth") + 1).otherwise(F.col("own"))
    members = paths.join(lengths, "conv")
    nodes = members.groupBy(F.col("at").alias("conv_id"), "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.sum(new).alias("size"), F.count_if(F.col("length") == F.col("depth")).alias("ends"),
        F.min("chars").alias("chars"), F.coalesce(F.min("up"), top).alias("parent_conv_id"))
    nodes = nodes.unionByName(root, allowMissingColumns=True) \
        .withColumn("n_leaves", (F.col("ends") == F.col("n_convs")).cast("bigint")) \
        .withColumn("saved_tokens", F.coalesce((F.col("n_convs") - 1) * F.col("chars"), F.lit(0).cast("bigint")))
    nodes, values = cut_lineage(nodes), ["n_leaves", "saved_tokens"]
    totals = branch_totals(nodes.select("conv_id", "depth", "parent_conv_id", "size", *values), paths.withColumn("up", F.coalesce("up", top)), values)
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    ends = members.where("length = depth").select(F.col("at").alias("conv_id"), "depth", "conv").unionByName(
        lengths.where("length = 0").select(top.alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), "conv"))
    node = ["conv_id", "depth"]
    return nodes.drop(*values).join(totals, node).join(children, node, "left").join(end_digests(ends), node, "left") \
        .select(*node, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"), "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
