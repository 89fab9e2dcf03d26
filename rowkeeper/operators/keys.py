"""Keys: which rows stand in the way of a key, which column sets could be one,
and how to keep one row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (reason 'duplicate') and one row
    for keys with a null part (reason 'null'); keys held once give nothing.

    One hash aggregate: partial counts are taken before the shuffle, so a
    key held by a large share of the rows costs one row per task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    dup = counted.filter(~any_null & (F.col("rows") > 1)).withColumn("reason", F.lit("duplicate"))
    nulls = (counted.filter(any_null)
             .agg(F.sum("rows").alias("rows"))
             .filter(F.col("rows") > 0)
             .select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
                     F.col("rows").cast("bigint").alias("rows"))
             .withColumn("reason", F.lit("null")))
    return dup.unionByName(nulls)


class KeyError_(ValueError):
    """A key that must be unique and not null is not."""


def require_key(df: DataFrame, keys: list[str], what: str = "table") -> None:
    """Stop with an error when ``keys`` is null or repeated in ``df``."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyError_(f"key {keys} of the {what} is not unique and not null: {[r.asDict() for r in bad]}")


def key_candidates(df: DataFrame, column_sets: list[list[str]]) -> DataFrame:
    """Test column sets as keys: rows, distinct value combinations (a null
    equal to a null), duplicate rows, rows with a null part, and whether
    the set is unique.

    Each set is one aggregation of its own columns only; partial aggregation
    keeps the shuffle to distinct combinations per task.
    """
    parts = []
    for cols in column_sets:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        per_value = (df.select(*cols)
                     .groupBy(*cols)
                     .agg(F.count(F.lit(1)).alias("n"), F.first(any_null).alias("has_null")))
        parts.append(per_value.agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(0)).alias("null_rows"),
        ).select(F.lit(",".join(cols)).alias("column_set"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "column_set",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
    ).withColumn("is_unique", (F.col("duplicate_rows") == 0) & (F.col("null_rows") == 0))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], count_col: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to
    right, nulls smallest); remaining ties go to the greatest row.

    Grouped with ``max_by`` so that a hot key is reduced before the shuffle
    instead of being sorted whole in one task. With ``count_col`` the number
    of rows the key held is added.
    """
    cols = [c for c in df.columns if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_col] if count_col else []
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols], *extra).select(
        *df.columns, *extra)


def positions_in_key(df: DataFrame, keys: list[str], order: list[str], pos_col: str = "_pos") -> DataFrame:
    """Add the 0-based position of every row within its key, by ``order``.

    The same numbers as ``row_number() - 1`` over a window partitioned by the
    key, but without a per-key window, which would sort every row of a key in
    one task: the rows are range-partitioned and sorted by (keys, order), so
    a key holding a large share of the rows spreads over many tasks; each row
    gets its global rank from its place in its task plus the rows of the
    tasks before (one small count per task, broadcast), and its position is
    that rank minus the least rank of its key (a partial aggregate). The partitioned
    rows are checkpointed before ranks are taken from them: every step must see the
    same partitions, and each would otherwise sample range bounds of its own. Ties in
    (keys, order) are broken by a hash of the whole row, so a recomputed
    task numbers its rows as before; rows equal in every column may swap.
    """
    from rowkeeper.session import cut_lineage
    tie = F.xxhash64(*[F.col(c) for c in df.columns if not isinstance(df.schema[c].dataType, T.MapType)])
    cols = [F.col(c) for c in [*keys, *order]]
    ranked = (df.withColumn("_tie", tie).repartitionByRange(*cols, F.col("_tie"))
              .sortWithinPartitions(*cols, "_tie")
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    ranked = cut_lineage(ranked.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_task").cast("bigint"), 33)))
    per_task = ranked.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    offsets = per_task.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    glob = ranked.join(F.broadcast(offsets), "_task").select(
        *df.columns, (F.col("_before") + F.col("_local")).alias("_rank"))
    first = glob.groupBy(*keys).agg(F.min("_rank").alias("_first"))
    first = first.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_first")
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    out = glob.join(first, same_key).select(*df.columns, (F.col("_rank") - F.col("_first")).alias(pos_col))
    return cut_lineage(out)
