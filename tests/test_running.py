"""Running totals over many tasks against a loop over each key's rows."""

import random

import pytest
from pyspark.sql import functions as F

from rowkeeper.operators.running import running_totals, spread_rows


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_running_totals_cross_tasks(spark, coalesce):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "a", "b", None]), rng.choice([None, *range(200)]), i, rng.choice([None, 1, 2, 3]))
            for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        df = spread_rows(spark.createDataFrame(rows, "k string, t int, id long, v long"), ["k"], ["t", "id"])
        got = {r.id: (r.s, r.m and tuple(r.m), r.x) for r in running_totals(df, ["k"], ["t", "id"], {
            "s": ("sum", F.col("v")), "m": ("max", F.when(F.col("v") > 1, F.struct("v", "id"))), "x": ("xor", F.col("id"))}).collect()}
        assert (df.select("_task").distinct().count() > 1) == (coalesce == "false")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for key in ("a", "b", None):
        total = best = mixed = None
        for _, t, i, v in sorted([r for r in rows if r[0] == key], key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
            total = total if v is None else (total or 0) + v
            best = max(best or (0, 0), (v, i)) if v and v > 1 else best
            mixed = (mixed or 0) ^ i
            assert got[i] == (total, best, mixed)


def test_running_totals_of_no_rows(spark):
    df = spark.createDataFrame([], "k string, t int")
    assert running_totals(spread_rows(df, ["k"], ["t"]), ["k"], ["t"], {"n": ("sum", F.lit(1))}).collect() == []
