"""Accepted changes that no logged write accompanied, as a stream over the
change feed and the access log.

A change may arrive long before or after the access that explains it, so
neither side can be forgotten after a time. What is kept is small instead: of
the access log one row per login and slot of ten minutes, with its first and
last write. Two moments of one slot are never further apart than the span
allowed, and of the slots beside it only the nearest write matters, so these
rows answer exactly whether a change was accompanied, by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.access import MICROS_PER_DAY, is_late
from rowkeeper.operators.changes import guard_changes
from rowkeeper.sources.tables import ROW_CHANGES, TABLE_ACCESSES, stream_table
from rowkeeper.streaming.microbatch import batch_days, read_days, read_store, run_until_done, write_days

# How far a write may be from the change it accompanies, in microseconds.
SPAN_US = 10 * 60 * 1_000_000

REPORT = "change_id bigint, account_id bigint, login string, op string, context string, changed_at timestamp"
REPORT_COLUMNS = [c.split()[0] for c in REPORT.split(", ")]


def _slot(at: str):
    return F.floor(F.unix_micros(at) / F.lit(SPAN_US))


def write_slots(accesses: DataFrame) -> DataFrame:
    """The first and last moment at which each login wrote, per slot and day."""
    return (accesses.where("login IS NOT NULL").groupBy("login", _slot("ts").alias("slot"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")).withColumn("day", F.to_date("first")))


def accompanied(changes: DataFrame, slots: DataFrame) -> DataFrame:
    """The ids of ``changes`` with a write of their login at most the span before or after."""
    span = F.expr(f"INTERVAL {SPAN_US} MICROSECONDS")
    near = changes.select("change_id", "login", "changed_at",
                          F.explode(F.sequence(_slot("changed_at") - 1, _slot("changed_at") + 1)).alias("slot"))
    return (near.join(slots.select("login", "slot", "first", "last"), ["login", "slot"])
            .where((F.col("changed_at") >= F.col("first") - span) & (F.col("changed_at") <= F.col("last") + span))
            .select("change_id").distinct())


def _days_near(df: DataFrame, *moments: str) -> list:
    """The days that the span around these moments touches."""
    span = F.expr(f"INTERVAL {SPAN_US} MICROSECONDS")
    ends = [F.to_date(end) for m in moments for end in (F.col(m) - span, F.col(m) + span)]
    return batch_days(df.select(F.explode(F.array(*ends)).alias("day")))


def unlogged_batch(out: str, policy: DataFrame, logins: DataFrame):
    """The foreachBatch function over rows that hold a ``change`` or a ``write``.

    ``writes`` keeps the slots of each batch, ``open`` the changes that nothing
    accompanied when they arrived, and ``met`` those of them that a write of a
    later batch accompanied after all.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slots = write_slots(batch.where("write IS NOT NULL").select("write.*")).persist()
        changes = guard_changes(batch.where("change IS NOT NULL").select("change.*").distinct(), policy)
        changes = changes.where("accepted").join(logins, "account_id", "left").select(*REPORT_COLUMNS).persist()
        try:
            if not slots.isEmpty():
                write_days(slots, f"{out}/writes", batch_id)
                earlier = read_days(spark, f"{out}/open", _days_near(slots, "first", "last"), before_batch=batch_id)
                if earlier is not None:
                    met = earlier.join(accompanied(earlier, slots), "change_id", "left_semi").select("change_id", "day")
                    if not met.isEmpty():
                        write_days(met, f"{out}/met", batch_id)
            known = read_days(spark, f"{out}/writes", _days_near(changes, "changed_at"), before_batch=batch_id + 1)
            found = changes if known is None else changes.join(accompanied(changes, known), "change_id", "left_anti")
            if not found.isEmpty():
                write_days(found.withColumn("day", F.to_date("changed_at")), f"{out}/open", batch_id)
        finally:
            slots.unpersist()
            changes.unpersist()
    return process


def run_unlogged_changes(spark: SparkSession, folder: str, out: str, policy: DataFrame, accounts: DataFrame,
                         files_per_trigger: int | None = None, delay_us: int = MICROS_PER_DAY) -> None:
    """Read row_changes and table_accesses from ``folder`` as streams and keep the report in ``out``.

    Both feed one query with one checkpoint, so a restart goes on where both
    stopped. Accesses received more than ``delay_us`` after they happened
    don't count, nor do those that only read. An account that stands in
    ``accounts`` more than once has the smallest of its logins.
    """
    changes = stream_table(spark, folder, "row_changes", ROW_CHANGES, files_per_trigger)
    writes = stream_table(spark, folder, "table_accesses", TABLE_ACCESSES, files_per_trigger) \
        .where((F.col("action") != "select") & ~is_late(F.col("received_at"), F.col("ts"), delay_us))
    both = changes.select(F.struct("*").alias("change")).unionByName(
        writes.select(F.struct("login", "ts").alias("write")), allowMissingColumns=True)
    logins = accounts.groupBy("account_id").agg(F.min("login").alias("login"))
    run_until_done(both, unlogged_batch(out, policy, logins), f"{out}/_checkpoint/unlogged")


def read_unlogged(spark: SparkSession, out: str) -> DataFrame:
    """The accepted changes that no write has accompanied so far, each once."""
    found, met = read_store(spark, f"{out}/open"), read_store(spark, f"{out}/met")
    if found is None:
        return spark.createDataFrame([], REPORT)
    if met is not None:
        found = found.join(met.select("change_id").distinct(), "change_id", "left_anti")
    return found.select(*REPORT_COLUMNS).dropDuplicates(["change_id"])
