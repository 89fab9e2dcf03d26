"""Synchronisation report over a whole set of table pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.keys import latest_per_key
from rowkeeper.operators.sync import _equal_rows

REPORT_OPS = ["insert", "update", "delete", "same", "conflict", "schema_add", "schema_drop", "schema_type"]


def _row_ops(source: DataFrame, target: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    s = latest_per_key(source.select(*keys, *compare), keys, [F.lit(0)], count_col="_ns")
    t = latest_per_key(target.select(*keys, *compare), keys, [F.lit(0)], count_col="_nt")
    s = s.select(*keys, *[F.col(c).alias(f"s_{c}") for c in compare], "_ns")
    t = t.select(*keys, *[F.col(c).alias(f"t_{c}") for c in compare], "_nt")
    j = s.join(t, keys, "full_outer")
    op = (F.when((F.col("_ns") > 1) | (F.col("_nt") > 1), "conflict")
          .when(F.col("_nt").isNull(), "insert")
          .when(F.col("_ns").isNull(), "delete")
          .when(_equal_rows(compare, "s_", "t_"), "same")
          .otherwise("update"))
    return j.groupBy(op.alias("op")).agg(F.count(F.lit(1)).alias("rows"))


def sync_report(pairs: dict[str, tuple]) -> DataFrame:
    """Rows per op for every pair, plus schema differences.

    ``pairs`` maps a name to (source, target, keys, compared columns, columns
    to ignore in the schema comparison). A key held more than once on either
    side is one conflict and nothing else. schema_add counts source-only
    columns, schema_drop target-only ones, schema_type common columns whose
    types differ. Every op is listed for every pair, zero included.
    """
    parts = []
    schema_rows = []
    spark = None
    for name, (source, target, keys, compare, ignore) in pairs.items():
        spark = source.sparkSession
        parts.append(_row_ops(source, target, keys, compare).select(F.lit(name).alias("table_name"), "op", "rows"))
        st = {f.name: f.dataType for f in source.schema if f.name not in ignore}
        tt = {f.name: f.dataType for f in target.schema if f.name not in ignore}
        schema_rows += [
            (name, "schema_add", sum(1 for c in st if c not in tt)),
            (name, "schema_drop", sum(1 for c in tt if c not in st)),
            (name, "schema_type", sum(1 for c in st if c in tt and st[c] != tt[c])),
        ]
    grid = spark.createDataFrame([(n, o) for n in pairs for o in REPORT_OPS], "table_name string, op string")
    schema = spark.createDataFrame(schema_rows, "table_name string, op string, rows bigint")
    counts = reduce(DataFrame.unionByName, parts).unionByName(schema)
    return (F.broadcast(grid).join(counts, ["table_name", "op"], "left")
            .select("table_name", "op", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


class SchemaMismatch(ValueError):
    """Source and target of a pair differ in columns or types."""


def sync_tables(pairs: dict[str, tuple], on_schema: str = "fail") -> dict[str, DataFrame]:
    """The new content of every target of a table set: equal to its source.

    ``pairs`` maps a name to (source, target, keys, compared columns, columns
    to ignore in the schema comparison). Source keys must be unique and not
    null. With ``on_schema='fail'`` a pair whose schemas differ stops the
    run; with ``'evolve'`` source-only columns are added, and target-only
    columns are kept (their values stay on keys the target held; a key held
    twice keeps its greatest row) and are null on new keys. Nothing is
    written; each result is a plan joined on its keys.
    """
    from rowkeeper.operators.keys import require_key
    if on_schema not in ("fail", "evolve"):
        raise ValueError(f"on_schema must be 'fail' or 'evolve', not {on_schema!r}")
    out = {}
    for name, (source, target, keys, _compare, ignore) in pairs.items():
        st = {f.name: f.dataType for f in source.schema if f.name not in ignore}
        tt = {f.name: f.dataType for f in target.schema if f.name not in ignore}
        if on_schema == "fail" and st != tt:
            raise SchemaMismatch(f"{name}: source and target schemas differ: {sorted(set(st) ^ set(tt))}")
        require_key(source, keys, f"source of {name}")
        target_only = [c for c in target.columns if c not in source.columns]
        new = source
        if target_only:
            kept = latest_per_key(target.select(*keys, *target_only), keys, [F.lit(0)])
            new = source.join(kept, keys, "left")
        cols = [c for c in target.columns if c in new.columns] + [c for c in source.columns if c not in target.columns]
        out[name] = new.select(*cols)
    return out
