"""Approximate nearest neighbours: one graph per shard of vectors, results merged."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.llm import hnsw
from rowkeeper.session import cut_lineage

#: About how many vectors a graph holds, and how many queries meet a graph at once.
SHARD, BLOCK = 8_192, 4_096


def usable(vector: str) -> Column:
    """Whether a vector has finite components that aren't all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = np.concatenate([np.asarray(c.flatten()) for c in column.chunks] or [np.zeros(0)])
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def build_index(vectors: DataFrame, keep: int) -> DataFrame:
    """Graphs of the distinct vectors in ``vector``, one row per shard, written to the shared folder.

    Equal vectors are one node that remembers its ``keep`` smallest ids; more
    of them can't be among the ``keep`` nearest of any query.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = cut_lineage(vectors.withColumn("place", place).where(F.col("place") <= keep)
                        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, math.ceil(nodes.count() / SHARD))

    def make(table: pa.Table) -> pa.Table:
        ids = table["ids"].combine_chunks()
        own = _matrix(table["vector"])
        graph, order = hnsw.build(own)
        return pa.table({
            "shard": table["shard"][:1], "originals": pa.array([own[order].astype(np.float64).tobytes()], pa.binary()),
            "vectors": pa.array([graph.vectors.tobytes()], pa.binary()),
            "layers": pa.array([[links.astype(np.int32).tobytes() for links in graph.layers]], pa.list_(pa.binary())),
            "ids": pa.array([ids.take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64())))})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return cut_lineage(dealt.groupBy("shard").applyInArrow(
        make, "shard bigint, originals binary, vectors binary, layers array<binary>, ids array<array<bigint>>"))


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query that the graphs find, with rank and score.

    Every query visits every shard, in blocks; the best of all shards stay.
    """
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    shards = index.select("shard").distinct()
    met = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))) \
        .withColumn("shard", F.explode(F.lit([r[0] for r in shards.collect()] or [0]).cast("array<bigint>")))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def look(graphs: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if graphs.num_rows and asked.num_rows:
            row = graphs.slice(0, 1).to_pylist()[0]
            n = len(row["ids"])
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(n, -1)
            graph = hnsw.Graph(vectors, [np.frombuffer(b, np.int32).reshape(-1, hnsw.LINKS if i == 0 else hnsw.LINKS // 2)
                                         for i, b in enumerate(row["layers"])])
            originals = np.frombuffer(row["originals"], np.float64).reshape(n, -1)
            own = _matrix(asked["vector"]).astype(np.float64)
            for query, vector, nodes in zip(asked["id"].to_pylist(), own, hnsw.search(graph, own)):
                nodes = nodes[nodes >= 0]
                scores = (originals[nodes] * vector).sum(axis=1)
                hits = []
                for i in np.argsort(-scores, kind="stable").tolist():
                    if len(hits) >= k and scores[i] < hits[k - 1][0]:
                        break
                    hits += [(float(scores[i]), x) for x in row["ids"][nodes[i]] if x != query]
                hits.sort(key=lambda h: (-h[0], h[1]))
                found += [(query, x, score) for score, x in hits[:k]]
        a, b, c = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    found = copies.groupBy("shard", "block").cogroup(met.groupBy("shard", "block")).applyInArrow(
        look, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(table: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For the rows that ``queries`` selects, the ``k`` rows with the largest inner product.

    A row isn't its own neighbour; equal scores go by the smaller key. Vectors
    that are null, zero, or hold a null or non-finite component take no part,
    nor do those of another dimension than most. Fewer than ``k`` rows come
    back if there are fewer others. Keys are integers; repeated keys are one.
    """
    usable_ = table.where(usable(vector) & F.col(key).isNotNull())
    common = usable_.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    rows = usable_.where(F.size(vector) == size).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                                                        queries.alias("asked"))
    rows = rows.dropDuplicates(["id"])
    return search_index(build_index(rows.select("id", "vector"), k + 1), rows.where("asked").select("id", "vector"), k)
