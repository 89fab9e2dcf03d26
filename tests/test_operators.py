"""Operators on small rows built here, odd rows included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowkeeper.operators.keys import positions_in_key


def test_positions_in_key_equal_row_number(spark):
    # one hot key, a null key, ties in the order column and repeated rows
    rows = [("hot", i % 7, f"v{i}") for i in range(500)]
    rows += [(None, 1, "a"), (None, 0, "b"), ("cold", 3, "x"), ("cold", 3, "x"), ("cold", 1, None)]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(5)
    got = positions_in_key(df, ["k"], ["o"]).groupBy("k", "o").agg(
        F.collect_set("_pos").alias("p")).collect()
    w = Window.partitionBy("k").orderBy("o")
    want = df.withColumn("_pos", F.row_number().over(w) - 1).groupBy("k", "o").agg(
        F.collect_set("_pos").alias("p")).collect()
    assert {(r.k, r.o): sorted(r.p) for r in got} == {(r.k, r.o): sorted(r.p) for r in want}


import datetime as dt

import pytest

from rowkeeper.functions import emails as E
from rowkeeper.functions import numerals as N
from rowkeeper.functions import sqltext as Q
from rowkeeper.operators import changes as C
from rowkeeper.operators import chars as CH
from rowkeeper.operators import sync as S
from rowkeeper.operators.keys import KeyError_
from rowkeeper.streaming.access import sessions_of

ROWS = "id bigint, name string, score double"


def test_diff_refuses_a_repeated_source_key(spark):
    src = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0)], ROWS)
    tgt = spark.createDataFrame([(1, "a", 1.0)], ROWS)
    with pytest.raises(KeyError_):
        S.diff_tables(src, tgt, ["id"]).collect()


def test_diff_ops_with_nulls_nan_and_a_repeated_target_key(spark):
    src = spark.createDataFrame([(1, None, float("nan")), (2, "b", 1.0), (3, "c", 0.0), (5, "e", 1.0)], ROWS)
    tgt = spark.createDataFrame([(1, None, float("nan")), (2, "B", 1.0), (3, "c", -0.0), (4, "d", None),
                                 (5, "e", 1.0), (5, "e2", 1.0)], ROWS)
    got = {r.id: r.op for r in S.diff_tables(src, tgt, ["id"], keep_same=True).collect()}
    assert got == {1: "same", 2: "update", 3: "same", 4: "delete", 5: "conflict"}
    summary = {r.op: r.rows for r in S.diff_summary(src, tgt, ["id"]).collect()}
    assert summary == {"insert": 0, "update": 1, "delete": 1, "same": 2, "conflict": 1}


def test_guard_reasons(spark):
    policy = spark.createDataFrame([("etl", "insert", "n"), ("etl", "update", "n"), ("etl", "update", "n"),
                                    ("app", "update", "n")], "context string, op string, note string")
    changes = spark.createDataFrame([(1, "etl", "insert"), (2, None, "update"), (3, "ETL", "update"),
                                     (4, "app", "delete"), (5, "app", "update")], "id int, context string, op string")
    got = {r.id: (r.accepted, r.reason) for r in C.guard_changes(changes, policy).collect()}
    assert got == {1: (True, "ok"), 2: (False, "no_context"), 3: (False, "unknown_context"),
                   4: (False, "op_not_allowed"), 5: (True, "ok")}


DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


def test_numerals_against_python_integers(spark):
    # made-up numerals: long, mixed case, leading zeros and invalid ones
    rows = [("ff", 16), ("FF", 16), ("0007", 8), ("z" * 40, 36), ("1" * 130, 2), ("19", 8), ("", 10),
            (None, 10), ("12", None), ("12", 1), ("1_000", 10), (" 12", 10), ("-5", 10), ("9" * 70, 10)]
    df = spark.createDataFrame(rows, "numeral string, base int")
    got = df.select("numeral", "base", N.invalid_reason(F.col("numeral"), F.col("base")).alias("reason"),
                    N.value_text(F.col("numeral"), F.col("base"), 10).alias("v10"),
                    N.value_text(F.col("numeral"), F.col("base"), 36).alias("v36")).collect()
    for r in got:
        ok = (r.numeral not in (None, "") and r.base is not None and 2 <= r.base <= 36
              and all(c in DIGITS[:r.base] for c in r.numeral.lower()))
        assert (r.reason == "ok") == ok
        if ok:
            v = int(r.numeral, r.base)
            assert r.v10 == str(v)
            assert int(r.v36, 36) == v


def test_headers_of_made_up_definitions(spark):
    texts = [
        "-- CREATE PROCEDURE dbo.old\nCREATE OR ALTER PROCEDURE [sales].[Refresh] AS SELECT 1",
        "/* create view x.y */ create view \"rep\".\"Daily\" as select 1",
        "ALTER FUNCTION calc_tax() RETURNS int",
        "SELECT * FROM t  -- a fragment with no header",
        "CREATE PROC dbo.p1 AS EXEC dbo.p2",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    kind, schema, name = Q.header_parts(F.col("d"))
    got = [tuple(r) for r in df.select(kind, schema, name).collect()]
    assert got == [("PROCEDURE", "sales", "Refresh"), ("VIEW", "rep", "Daily"), ("FUNCTION", None, "calc_tax"),
                   (None, None, None), ("PROCEDURE", "dbo", "p1")]


def test_pieces_of_odd_texts_join_back(spark):
    limit = 10
    texts = ["", "short", "a" * 25, "line one\r\nline two\nx", "\n\n\n", "exactly10!" * 3, "é😀 " * 9]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, t string")
    rows = df.select("k", F.posexplode(F.regexp_extract_all("t", F.lit(Q.piece_pattern(limit)), 0))).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: (r.k, r.pos)):
        assert 0 < len(r.col) <= limit
        parts[r.k] = parts.get(r.k, "") + r.col
    for i, t in enumerate(texts):
        assert parts.get(i, "") == t


def test_alphabet_of_odd_strings(spark):
    texts = ["héllo", "", None, "a b​😀😀", "é"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.ch: (r.code, r.n, r.rows) for r in CH.column_alphabet(df, "t").collect()}
    want = {}
    for t in texts:
        for ch in set(t or ""):
            code, n, rows = want.get(ch, (ord(ch), 0, 0))
            want[ch] = (code, n + t.count(ch), rows + 1)
    assert got == want


def test_email_normalisation_cases(spark):
    # made-up addresses
    rows = [(" Ann.Lee+News@Mail.TEST\t",), ("x at y.test",), ("x@",), ("@y.test",), ("x@@y.test",), ("x@y",),
            (None,)]
    df = spark.createDataFrame(rows, "e string")
    n = E.email_norm(F.col("e"))
    got = [tuple(r) for r in df.select(E.is_valid(n), E.dedup_address(n)).collect()]
    assert got == [(True, "ann.lee@mail.test"), (False, None), (False, None), (False, None), (False, None),
                   (False, None), (False, None)]


def test_sessions_by_brute_force(spark):
    base = dt.datetime(2026, 1, 1, 0, 50)
    gaps = [0, 20, 30, 31, 5, 0, 45, 29, 29, 29, 120]  # minutes after the previous event
    ts, rows = base, []
    for i, g in enumerate(gaps):
        ts = ts + dt.timedelta(minutes=g)
        rows.append((i, "svc", ts, f"t{i % 3}"))
    rows.append((100, "other", base, "t9"))
    df = spark.createDataFrame(rows, "event_id int, login string, ts timestamp, table_name string")
    got = sorted((r.login, r.session_start, r.session_end, r.events, r.tables) for r in sessions_of(df).collect())
    want, cur = [], None
    for login in ("other", "svc"):
        evs = sorted((r for r in rows if r[1] == login), key=lambda r: r[2])
        cur = None
        for r in evs:
            if cur is None or r[2] - cur["last"] > dt.timedelta(minutes=30):
                if cur:
                    want.append(cur)
                cur = {"login": login, "start": r[2], "last": r[2], "n": 0, "t": set()}
            cur["last"], cur["n"] = r[2], cur["n"] + 1
            cur["t"].add(r[3])
        want.append(cur)
    want = sorted((w["login"], w["start"], w["last"] + dt.timedelta(minutes=30), w["n"], len(w["t"])) for w in want)
    assert got == want


def test_mask_columns_rules(spark):
    from rowkeeper.operators.mask import mask_columns
    # made-up personal data for the test
    rows = [(1, "Anna Ёлкина 7", " Anna.X+1@Mail.Test ", "4111222233334444", dt.date(1990, 5, 17), 100.0),
            (2, None, "not an address", "12", None, None),
            (3, "bob", None, "1234567", dt.date(2001, 1, 1), -50.0)]
    df = spark.createDataFrame(rows, "id int, name string, email string, card string, born date, balance double")
    rules = {"name": "chars", "email": "email", "card": ("partial", 2, 3), "born": "year",
             "balance": ("noise", 10)}
    got = mask_columns(df, rules, salt="s", key="id").orderBy("id").collect()
    assert [r.name for r in got] == ["Xxxx Xxxxxx n", None, "xxx"]
    assert [r.email for r in got] == ["a***@mail.test", None, None]
    assert [r.card for r in got] == ["41" + "*" * 11 + "444", "**", "12**567"]
    assert [r.born for r in got] == [dt.date(1990, 1, 1), None, dt.date(2001, 1, 1)]
    for r, (_, _, _, _, _, bal) in zip(got, rows):
        assert (r.balance is None) == (bal is None)
        if bal is not None:
            assert abs(r.balance - bal) <= abs(bal) * 0.1 + 1e-9
    again = mask_columns(df, rules, salt="s", key="id").orderBy("id").collect()
    assert [r.balance for r in again] == [r.balance for r in got]
    h = mask_columns(df, {"email": "hash"}, salt="s").collect()
    assert len({r.email for r in h if r.email}) == 2 and any(r.email is None for r in h)
    with pytest.raises(ValueError):
        mask_columns(df, {"name": "scramble"}, salt="s")


def test_extract_and_dedup_emails(spark):
    from rowkeeper.operators.emails import dedup_by_email, extract_emails, normalize_emails
    # made-up addresses
    texts = spark.createDataFrame([(1, "write A@B.test or c.d@e-f.example.org, not x@y"), (2, None), (3, "none")],
                                  "k int, t string")
    got = [(r.k, r.pos, r.email) for r in extract_emails(texts, ["k"], "t").orderBy("k", "pos").collect()]
    assert got == [(1, 0, "a@b.test"), (1, 1, "c.d@e-f.example.org")]
    acc = spark.createDataFrame([(1, "Ann+x@M.test", dt.datetime(2026, 1, 2)), (2, "ann@m.test", dt.datetime(2026, 1, 1)),
                                 (3, "bad", dt.datetime(2026, 1, 1)), (4, None, dt.datetime(2026, 1, 1))],
                                "account_id int, email string, created_at timestamp")
    kept = {r.account_id: r.variants for r in dedup_by_email(acc, "account_id").collect()}
    assert kept == {2: 2, 3: 1, 4: 1}
    n = {r.account_id: r.email_out for r in normalize_emails(acc, "email", drop_tag=True).collect()}
    assert n == {1: "ann@m.test", 2: "ann@m.test", 3: None, 4: None}


def test_sync_tables_make_targets_equal(spark):
    from rowkeeper.operators.sync import diff_summary
    from rowkeeper.operators.tableset import SchemaMismatch, sync_tables
    src = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (4, "d", 4.0)], ROWS)
    tgt = spark.createDataFrame([(1, "a", 9.0, "x"), (2, "b", None, "y"), (2, "b2", None, "z"), (3, "c", 3.0, "w")],
                                ROWS + ", extra string")
    with pytest.raises(SchemaMismatch):
        sync_tables({"t": (src, tgt, ["id"], ["name", "score"], [])})
    new = sync_tables({"t": (src, tgt, ["id"], ["name", "score"], [])}, on_schema="evolve")["t"]
    assert new.columns == ["id", "name", "score", "extra"]
    got = {r.id: (r.name, r.score, r.extra) for r in new.collect()}
    assert got == {1: ("a", 1.0, "x"), 2: ("b", None, "z"), 4: ("d", 4.0, None)}
    ops = {r.op: r.rows for r in diff_summary(src, new.drop("extra"), ["id"]).collect()}
    assert ops["same"] == 3 and ops["insert"] == ops["update"] == ops["delete"] == ops["conflict"] == 0


def test_apply_change_set_settles_repeated_keys_by_order(spark):
    tgt = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], ROWS)
    changes = spark.createDataFrame([("update", 1, "a1", 1.5, 1), ("update", 1, "a2", 1.7, 2), ("delete", 2, None, None, 1),
                                     ("insert", 4, "d", None, 1), ("same", 3, "zz", 0.0, 1)],
                                    "op string, id bigint, name string, score double, seq int")
    with pytest.raises(ValueError):
        S.apply_change_set(tgt, changes, ["id"]).collect()
    got = {r.id: (r.name, r.score) for r in S.apply_change_set(tgt, changes, ["id"], ["seq"]).collect()}
    assert got == {1: ("a2", 1.7), 3: ("c", 3.0), 4: ("d", None)}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_in_key_over_many_partitions(spark, coalesce):
    # small partitions, so that rows are really cut into ranges and these merged again
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": coalesce, "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 600_000
        df = spark.range(n).select((F.col("id") % 3 * (F.col("id") % 1000)).alias("k"), F.col("id").alias("o"),
                                   F.sha2(F.col("id").cast("string"), 256).alias("pad"))
        got = positions_in_key(df, ["k"], ["o"])
        want = df.select("k", "o", (F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1).alias("want"))
        same = got.join(want, ["k", "o"]).where(F.col("_pos") == F.col("want")).count()
        assert (got.count(), same) == (n, n)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_long_runs_of_digits_and_letters_are_masked(spark):
    from rowkeeper.functions.patterns import mask_text
    texts = ["7" * 100_000, "x" * 1_000_000, "a@b.com_x@y.de 1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(*mask_text(F.col("t"))).collect()]
    assert got == [("[number]", 0, 1), (texts[1], 0, 0), ("[email][email] [number]", 2, 1)]
