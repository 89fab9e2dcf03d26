"""Running totals over the ordered rows of each key, spread over many tasks.

A window over a key sorts and scans all its rows in one task. Here a key's
rows lie in as many tasks as their number asks for: each task totals its own
stretch, and what a key had in the tasks before is added to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.session import cut_lineage

#: How rows are totalled, and how two totals (null for none) become one.
KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a.bitwiseXOR(b), a, b)),
}


def spread_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` in tasks that each hold one stretch of the rows ordered by ``keys`` and ``order``.

    Adds ``_task``, which grows with the order, and ``_tie``, which orders
    rows that are equal in ``keys`` and ``order``. The rows are checkpointed:
    all later steps must see the same stretches.
    """
    tie = F.xxhash64(*[F.col(c) for c in df.columns if not isinstance(df.schema[c].dataType, T.MapType)])
    placed = df.withColumn("_tie", tie).repartitionByRange(*keys, *order, "_tie")
    return cut_lineage(placed.withColumn("_task", F.spark_partition_id()))


def running_totals(rows: DataFrame, keys: list[str], order: list[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add, for each name in ``totals``, the total of a row's key up to and with the row.

    ``rows`` come from :func:`spread_rows` with the same ``keys`` and
    ``order``. A total is a kind (``sum``, ``max`` or ``xor``) and a column;
    nulls are skipped. Null keys are equal to each other.
    """
    so_far = Window.partitionBy("_task", *keys).orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.select("*", *[KINDS[k][0](c).over(so_far).alias(name) for name, (k, c) in totals.items()])
    # one row for each task: a key that goes on in the next task is the last here and the first there
    stretches = rows.groupBy("_task").agg(F.min(F.struct(*keys)).alias("first"), F.max(F.struct(*keys)).alias("last")) \
        .orderBy("_task").collect()
    crossing = {a["last"] for a, b in zip(stretches, stretches[1:]) if a["last"] == b["first"]}
    if not crossing:
        return out
    names = [f"_key{i}" for i in range(len(keys))]
    some = rows.sparkSession.createDataFrame([tuple(k) for k in crossing],
                                             T.StructType([T.StructField(n, rows.schema[k].dataType) for n, k in zip(names, keys)]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)])
    before = Window.partitionBy(*names).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.join(F.broadcast(some), same).groupBy(*names, F.col("_task").alias("_at")) \
        .agg(*[KINDS[k][0](c).alias(name) for name, (k, c) in totals.items()]) \
        .select(*names, "_at", *[KINDS[k][0](name).over(before).alias(f"_before_{name}") for name, (k, _) in totals.items()])
    joined = out.join(F.broadcast(carried), same & (F.col("_task") == F.col("_at")), "left")
    return joined.select(*rows.columns, *[KINDS[k][1](F.col(name), F.col(f"_before_{name}")).alias(name) for name, (k, _) in totals.items()])
