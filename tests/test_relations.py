"""Keys and references found in tables against trying everything."""

import os
import random
from collections import Counter
from itertools import combinations

from rowkeeper.operators import relations
from rowkeeper.operators.relations import column_references, minimal_keys
from rowkeeper.plans import schema_jobs


def all_keys(rows, names):
    rows, keys = set(rows), []
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            values = {tuple(r[i] for i in s) for r in rows}
            if rows and len(values) == len(rows) and not any(None in v for v in values) and not any(k <= set(s) for k in keys):
                keys.append(set(s))
    return sorted([names[i] for i in sorted(k)] for k in keys)


def test_minimal_keys_equal_trying_every_set(spark):
    rng = random.Random(11)
    for n, most in ((1, 2), (30, 6), (60, 9), (200, 6), (0, 1)):
        rows = [tuple(rng.randint(0, most) for _ in range(4)) + (rng.choice([None, 1]),) for _ in range(n)]
        df = spark.createDataFrame(rows + rows[:3], "a int, b int, c int, d int, e int")
        assert sorted(minimal_keys(df)) == all_keys(rows, "abcde")


def test_keys_of_the_tables(spark, sf):
    got = {(r.table_name, r.column_set) for r in schema_jobs.minimal_keys(spark, sf).collect()}
    assert {("row_changes", "change_id"), ("object_definitions", "def_id")} <= got
    assert not any(a[0] == b[0] and set(a[1].split(",")) < set(b[1].split(",")) for a in got for b in got)


def test_references_equal_comparing_all_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {}
    for name in schema_jobs.DOMAIN_TABLES + schema_jobs.USAGE_TABLES:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        kinds = dict(df.dtypes)
        rows = df.select([c for c in df.columns if kinds[c] in ("string", "bigint", "int")]).collect()
        for i, c in enumerate(rows[0].__fields__ if rows else []):
            counts[name, c] = kinds[c] == "string", Counter(r[i] for r in rows if r[i] is not None)
    want = set()
    for a, (text, own) in counts.items():
        for b, (other_text, other) in counts.items():
            orphans = sum(n for v, n in own.items() if v not in other)
            if a[0] != b[0] and text == other_text and own and other and 20 * orphans <= own.total():
                want.add((*a, *b, own.total(), orphans, orphans / own.total(), max(other.values()) == 1))
    assert {tuple(r) for r in schema_jobs.column_references(spark, folder).collect()} == want
    assert any(r[:4] == ("tickets", "account_id", "accounts", "account_id") for r in want)


def test_references_of_long_texts_and_empty_columns(spark):
    a = spark.createDataFrame([("x" * 100, 1, None), ("y", 2, None)], "t string, n int, e string")
    b = spark.createDataFrame([("x" * 100, 1), ("y", 2), ("1", 3)], "t string, n long")
    got = {tuple(r[:4]) for r in column_references({"a": a, "b": b}).collect()}
    assert got == {("a", "t", "b", "t"), ("a", "n", "b", "n")}


def test_values_of_larger_tables_are_dealt_over_more_partitions(spark, monkeypatch):
    dealt, keep = [], relations.cut_lineage
    monkeypatch.setattr(relations, "CELLS_A_PARTITION", 20)
    monkeypatch.setattr(relations, "cut_lineage", lambda df: dealt.append(df.rdd.getNumPartitions()) or keep(df))
    own, joins = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for n in (100, 200):
            a = spark.range(n).selectExpr("id AS k", "cast(id % 7 AS string) AS t")
            got = {tuple(r) for r in column_references({"a": a, "b": a.select("k")}).collect()}
            assert got == {("a", "k", "b", "k", n, 0, 0.0, True), ("b", "k", "a", "k", n, 0, 0.0, True)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", joins)
    assert dealt == [15, 30] and spark.conf.get("spark.sql.shuffle.partitions") == own


def test_one_look_refutes_many_column_sets(spark):
    rows = [(i, i % 7, i % 5, None if i % 2 else i) for i in range(400)] + [(400 + i, i, 900 + i, 1) for i in range(2)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int").cache()
    assert relations._agreements(df, ["a"], ["a", "b", "c", "d"]) == []
    found = relations._agreements(df, ["b"], ["a", "b", "c", "d"])
    assert len(found) > 1 and all("b" in f and "a" not in f for f in found)
    # rows that differ only in where their null is are different
    nulls = spark.createDataFrame([(1, None, 5), (1, 5, None)], "a int, b int, c int")
    assert relations._agreements(nulls, ["a"], ["a", "b", "c"]) == [{"a"}]


def test_only_keys_are_tried_on_the_whole_table(spark, monkeypatch):
    tried, try_one = [], relations._agreements
    monkeypatch.setattr(relations, "_agreements", lambda df, columns, every: tried.append(sorted(columns)) or try_one(df, columns, every))
    monkeypatch.setattr(relations, "cut_lineage", None)  # a session without a checkpoint folder will do
    rows = [(i, i // 10, i % 10, i % 3, None if i % 4 else "x") for i in range(300)]
    df = spark.createDataFrame(rows + rows[:50], "a int, b int, c int, d int, e string")
    assert minimal_keys(df) == [["a"], ["b", "c"]] == sorted(tried)
    # two rows that differ only in a column with nulls: there is no key
    assert minimal_keys(spark.createDataFrame([(1, 2, None), (1, 2, "x"), (2, 2, "x")], "a int, b int, c string")) == []
    assert len(tried) == 2


def test_rare_agreements_are_found_beyond_the_first_rows(spark, monkeypatch):
    monkeypatch.setattr(relations, "FEW", 20)
    for pairs in (1, 200):  # too few for a part of the values, and enough
        rows = [(i, i, i % 2) for i in range(1000)] + [(i, i + 5000, 1 - i % 2) for i in range(pairs)]
        df = spark.createDataFrame(rows, "a int, b int, c int").repartition(3, "b")
        assert minimal_keys(df) == [["b"], ["a", "c"]]
