"""Synchronising two tables: change sets, changed cells, summaries and the
application of a change set.

The two sides meet in one full outer join on the key. The target side is
first reduced to one row per key with a count, by aggregation, so repeated
keys in the target neither multiply rows nor pile up in one join task, and
the join itself sees unique keys on both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.values import value_text
from rowkeeper.operators.keys import latest_per_key, require_key

OPS = ["insert", "update", "delete", "same", "conflict"]


def _equal_rows(cols: list[str], left: str, right: str) -> Column:
    """All ``cols`` equal, null equal to null (also NaN to NaN)."""
    if not cols:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols])


def common_columns(source: DataFrame, target: DataFrame, keys: list[str]) -> list[str]:
    tcols = set(target.columns)
    return [c for c in source.columns if c in tcols and c not in keys]


def _joined(source: DataFrame, target: DataFrame, keys: list[str], compare: list[str],
            target_rows: DataFrame | None = None) -> DataFrame:
    """Source (prefix s_) and target reduced per key (prefix t_) side by side
    with the op of every key."""
    if target_rows is None:
        target_rows = latest_per_key(target.select(*keys, *compare), keys, [F.lit(0)], count_col="_n")
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in compare], F.lit(True).alias("_in_s"))
    t = target_rows.select(*keys, *[F.col(c).alias(f"t_{c}") for c in compare], "_n")
    j = s.join(t, on=keys, how="full_outer")
    op = (F.when(F.col("_n") > 1, "conflict")
          .when(F.col("_in_s").isNull(), "delete")
          .when(F.col("_n").isNull(), "insert")
          .when(_equal_rows(compare, "s_", "t_"), "same")
          .otherwise("update"))
    return j.withColumn("op", op)


def diff_tables(source: DataFrame, target: DataFrame, keys: list[str], compare: list[str] | None = None,
                keep_same: bool = False, check: bool = True) -> DataFrame:
    """The change set that turns ``target`` into ``source``.

    op is insert (key only in source), delete (only in target), update (in
    both, some compared column differs, nulls equal to nulls), conflict (key
    held more than once in target) or, with ``keep_same``, same. Plain columns
    carry the source values (null for delete and conflict), ``old_`` columns
    the target values (null for insert and conflict).
    """
    compare = compare or common_columns(source, target, keys)
    if check:
        require_key(source, keys, "source")
    j = _joined(source, target, keys, compare)
    if not keep_same:
        j = j.filter(F.col("op") != "same")
    new_vals = [F.when(F.col("op").isin("insert", "update", "same"), F.col(f"s_{c}")).alias(c) for c in compare]
    old_vals = [F.when(F.col("op").isin("delete", "update", "same"), F.col(f"t_{c}")).alias(f"old_{c}")
                for c in compare]
    return j.select("op", *keys, *new_vals, *old_vals)


def diff_summary(source: DataFrame, target: DataFrame, keys: list[str], compare: list[str] | None = None,
                 check: bool = True) -> DataFrame:
    """Keys per op; all five ops listed, zero included."""
    compare = compare or common_columns(source, target, keys)
    if check:
        require_key(source, keys, "source")
    counts = _joined(source, target, keys, compare).groupBy("op").agg(F.count(F.lit(1)).alias("rows"))
    spark = source.sparkSession
    all_ops = F.broadcast(spark.createDataFrame([(o, i) for i, o in enumerate(OPS)], "op string, _i int"))
    return (all_ops.join(counts, "op", "left")
            .select("op", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "_i")
            .orderBy("_i").drop("_i"))


def _cells(compare: list[str], types: dict, left: str, right: str, changed_only: bool,
           left_null_ok: bool = True) -> Column:
    """Array of (column_name, old_value, new_value) for the compared columns."""
    items = []
    for c in compare:
        old, new = F.col(f"{left}{c}"), F.col(f"{right}{c}")
        cond = ~old.eqNullSafe(new) if changed_only else F.lit(True)
        items.append(F.when(cond, F.struct(F.lit(c).alias("column_name"),
                                           value_text(old, types[c]).alias("old_value"),
                                           value_text(new, types[c]).alias("new_value"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def diff_cells(source: DataFrame, target: DataFrame, keys: list[str], compare: list[str] | None = None,
               check: bool = True) -> DataFrame:
    """One row per changed cell of keys held once on both sides; values as text."""
    compare = compare or common_columns(source, target, keys)
    if check:
        require_key(source, keys, "source")
    types = {c: source.schema[c].dataType for c in compare}
    j = _joined(source, target, keys, compare).filter(F.col("op") == "update")
    return (j.select(*keys, F.inline(_cells(compare, types, "t_", "s_", True)))
            .select(*keys, "column_name", "old_value", "new_value"))


def change_log(source: DataFrame, target: DataFrame, keys: list[str], actor: str, logged_at: Column,
               target_order: list[Column], compare: list[str] | None = None, check: bool = True) -> DataFrame:
    """What one synchronisation of ``target`` to ``source`` changes, cell by cell.

    A target key held twice counts by its row with the greatest
    ``target_order``. insert logs every non-null source column, delete every
    non-null target column, update every changed column.
    """
    compare = compare or common_columns(source, target, keys)
    if check:
        require_key(source, keys, "source")
    types = {c: source.schema[c].dataType for c in compare}
    reduced = latest_per_key(target.select(*keys, *compare), keys, target_order, count_col="_n")
    reduced = reduced.withColumn("_n", F.lit(1))
    j = _joined(source, target, keys, compare, target_rows=reduced).filter(F.col("op") != "same")
    items = []
    for c in compare:
        old, new = F.col(f"t_{c}"), F.col(f"s_{c}")
        op = F.col("op")
        keep = (F.when(op == "insert", new.isNotNull())
                .when(op == "delete", old.isNotNull())
                .otherwise(~old.eqNullSafe(new)))
        items.append(F.when(keep, F.struct(
            F.lit(c).alias("column_name"),
            F.when(op != "insert", value_text(old, types[c])).alias("old_value"),
            F.when(op != "delete", value_text(new, types[c])).alias("new_value"))))
    cells = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (j.select(*keys, "op", F.inline(cells))
            .select(*keys, "op", "column_name", "old_value", "new_value",
                    F.lit(actor).alias("actor"), logged_at.alias("logged_at")))


def sync_to_source(source: DataFrame, target: DataFrame, keys: list[str], stamp_col: str, run_time: Column,
                   compare: list[str] | None = None) -> DataFrame:
    """The new target: every source row with its compared columns as stored,
    and ``stamp_col`` kept where the key was held once and nothing differs,
    else set to ``run_time``. Target keys the source lacks are gone.
    """
    compare = compare or common_columns(source, target, keys)
    t = latest_per_key(target.select(*keys, *compare, stamp_col), keys, [F.lit(0)], count_col="_n")
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in compare])
    tt = t.select(*keys, *[F.col(c).alias(f"t_{c}") for c in compare], F.col(stamp_col).alias("_stamp"), "_n")
    j = s.join(tt, on=keys, how="left")
    keep = (F.col("_n") == 1) & _equal_rows(compare, "s_", "t_")
    return j.select(*keys, *[F.col(f"s_{c}").alias(c) for c in compare],
                    F.when(keep, F.col("_stamp")).otherwise(run_time).alias(stamp_col),
                    F.when(F.col("_n").isNull(), "insert").when(keep, "same").otherwise("update").alias("_op"))


def apply_change_set(target: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str] | None = None,
                     op: str = "op") -> DataFrame:
    """``target`` after a change set such as :func:`diff_tables` returns.

    insert and update rows put their plain columns in place of the key's
    target rows; delete removes the key; other ops (same, conflict) leave
    the target as it is. A key that occurs more than once in ``changes`` is
    settled by its last row by ``order_by``, which is then required. The
    latest change per key is taken with ``max_by`` (partial before the
    shuffle), and the target is joined on the key once.
    """
    cols = target.columns
    acting = changes.filter(F.col(op).isin("insert", "update", "delete"))
    if order_by:
        latest = latest_per_key(acting.select(*keys, op, *[c for c in cols if c not in keys], *order_by), keys,
                                [F.col(c) for c in order_by])
    else:
        repeated = acting.groupBy(*keys).count().filter("count > 1").limit(1).count()
        if repeated:
            raise ValueError(f"keys {keys} repeat in the change set; give order_by to settle them")
        latest = acting
    kept = target.join(latest.select(*keys), keys, "left_anti")
    new = latest.filter(F.col(op) != "delete").select(*cols)
    return kept.unionByName(new)
