"""Streams fed in several files, stopped and restarted, end where the batch
SQL of their result ends: nothing lost, nothing counted twice."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowkeeper.plans import change_jobs, stream_jobs
from rowkeeper.plans.common import COPY_COLUMNS, load
from rowkeeper.sources.tables import ROW_CHANGES
from rowkeeper.streaming import access as SA
from rowkeeper.streaming import changes as SC
from rowkeeper.streaming import unlogged as SU
from tests.conftest import canon, duck_for

PARTS = 4


def _deliver(src: str, name: str, dest: str, parts: range) -> None:
    """Write slices of a table, in file order, as new files of ``dest``."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    n = t.num_rows
    os.makedirs(os.path.join(dest, f"{name}.parquet"), exist_ok=True)
    for i in parts:
        lo, hi = i * n // PARTS, (i + 1) * n // PARTS
        pq.write_table(t.slice(lo, hi - lo), os.path.join(dest, f"{name}.parquet", f"part-{i:05d}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_access_log_over_restarts(spark, data_dir):
    # Files are delivered in arrival order here; the odd-rows folder holds
    # repeated event ids whose earlier delivery sits further down the file,
    # which an append-only log split over batches cannot log first.
    folder = os.path.join(data_dir, "sf0.01")
    feed = tempfile.mkdtemp(prefix="rowkeeper-feed-")
    out = os.path.join(tempfile.mkdtemp(prefix="rowkeeper-out-"), "log")
    _deliver(folder, "table_accesses", feed, range(0, 2))
    SA.run_access_log(spark, feed, out, files_per_trigger=1, hourly=True, sessions=True)
    _deliver(folder, "table_accesses", feed, range(2, PARTS))
    SA.run_access_log(spark, feed, out, files_per_trigger=1, hourly=True, sessions=True)
    duck = duck_for(folder)
    assert canon(SA.read_log(spark, out).collect()) == canon(duck.sql(stream_jobs.ACCESS_LOG_STREAM_SQL).fetchall())
    assert canon(SA.read_hourly(spark, out).collect()) == canon(
        duck.sql(stream_jobs.ACCESS_COUNTS_HOURLY_STREAM_SQL).fetchall())
    # hours are emitted once, when a day has passed since their end; the last day's are still open
    emitted = spark.read.parquet(f"{out}/hourly").drop("batch")
    over = duck.sql(f"""SELECT * FROM ({stream_jobs.ACCESS_COUNTS_HOURLY_STREAM_SQL}) WHERE hour + INTERVAL 25 HOUR <=
        (SELECT max(received_at) FROM ({stream_jobs.ACCESS_LOG_STREAM_SQL}))""").fetchall()
    assert over and canon(emitted.select(*SA.HOUR_COLUMNS).collect()) == canon(over)
    assert canon(SA.read_sessions(spark, out).collect()) == canon(
        duck.sql(stream_jobs.LOGIN_SESSIONS_STREAM_SQL).fetchall())


def test_change_feed_over_restarts(spark, folder):
    feed = tempfile.mkdtemp(prefix="rowkeeper-feed-")
    out = os.path.join(tempfile.mkdtemp(prefix="rowkeeper-out-"), "feed")
    policy = load(spark, folder, "context_policy")
    start = change_jobs.start_state(spark, folder).select(*COPY_COLUMNS)
    for parts in (range(0, 1), range(1, PARTS)):
        _deliver(folder, "row_changes", feed, parts)
        SC.run_change_feed(spark, feed, out, policy, start, files_per_trigger=1, apply=True, volume=True)
    duck = duck_for(folder)
    assert canon(SC.read_quarantine(spark, out).collect()) == canon(
        duck.sql(stream_jobs.REJECTED_CHANGES_STREAM_SQL).fetchall())
    assert canon(SC.read_volume(spark, out).collect()) == canon(
        duck.sql(stream_jobs.CHANGE_VOLUME_STREAM_SQL).fetchall())
    assert canon(SC.read_copy(spark, out).collect()) == canon(
        duck.sql(change_jobs.GUARDED_CHANGE_STREAM_SQL).fetchall())


def test_audit_follows_arrival_over_restarts(spark):
    """A change that arrives after one with a higher number is logged against that one's values."""
    feed, at = tempfile.mkdtemp(prefix="rowkeeper-feed-"), datetime.datetime(2026, 1, 1)
    out = os.path.join(tempfile.mkdtemp(prefix="rowkeeper-out-"), "feed")
    policy = spark.createDataFrame([("app", "update", "")], "context string, op string, note string")
    start = spark.createDataFrame([(1, "old")], "account_id long, email string").selectExpr(
        *[c if c in ("account_id", "email") else f"CAST(NULL AS {'double' if c == 'balance' else 'string'}) AS {c}" for c in COPY_COLUMNS])
    for seq in (10, 5, 20):
        row = spark.createDataFrame([(seq, 1, "update", "app", seq, at, f"mail{seq}", None, None, None)], ROW_CHANGES)
        row.write.mode("append").parquet(f"{feed}/row_changes.parquet")
        SC.run_change_feed(spark, feed, out, policy, start, audit=True)
    got = [(r.change_id, r.old_value, r.new_value) for r in SC.read_audit(spark, out).collect()]
    assert sorted(got) == [(5, "mail10", "mail5"), (10, "old", "mail10"), (20, "mail5", "mail20")]


def test_hours_after_files_out_of_order(spark, data_dir):
    """Files delivered last to first: hours that were emitted too early are corrected."""
    folder = os.path.join(data_dir, "sf0.001")
    feed = tempfile.mkdtemp(prefix="rowkeeper-feed-")
    out = os.path.join(tempfile.mkdtemp(prefix="rowkeeper-out-"), "log")
    for part in reversed(range(PARTS)):
        _deliver(folder, "table_accesses", feed, range(part, part + 1))
        SA.run_access_log(spark, feed, out, hourly=True)
    logged = SA.read_log(spark, out).groupBy("table_name", "action", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*"), F.sum("rows_touched"))
    assert canon(SA.read_hourly(spark, out).collect()) == canon(logged.collect())


@pytest.mark.parametrize("accesses_first", [False, True])
def test_unlogged_changes_over_restarts(spark, folder, accesses_first):
    """Whether accesses come before or after the changes they accompany makes no difference."""
    feed = tempfile.mkdtemp(prefix="rowkeeper-feed-")
    out = os.path.join(tempfile.mkdtemp(prefix="rowkeeper-out-"), "unlogged")
    tables = [("row_changes", range(0, 3)), ("table_accesses", range(0, 1))]
    rest = [("row_changes", range(3, PARTS)), ("table_accesses", range(1, PARTS))]
    if accesses_first:
        tables, rest = [("row_changes", range(0, 1)), ("table_accesses", range(0, PARTS))], [("row_changes", range(1, PARTS))]
    for delivered in (tables, rest):
        for name, parts in delivered:
            _deliver(folder, name, feed, parts)
        SU.run_unlogged_changes(spark, feed, out, load(spark, folder, "context_policy"), load(spark, folder, "accounts"),
                                files_per_trigger=2)
    want = duck_for(folder).sql(stream_jobs.UNLOGGED_CHANGES_STREAM_SQL).fetchall()
    assert want and canon(SU.read_unlogged(spark, out).collect()) == canon(want)
