"""The access log as a stream: each event logged once, late deliveries left
out and counted, hourly counts and login sessions kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.access import MICROS_PER_DAY, is_late
from rowkeeper.sources import store
from rowkeeper.sources.tables import TABLE_ACCESSES, stream_table
from rowkeeper.streaming.microbatch import (batch_days, latest_snapshot, read_days, read_store, run_until_done,
                                            write_days)

LOG_COLUMNS = [f.name for f in TABLE_ACCESSES]


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per event id: its earliest received delivery, and the timestamps of the
    micro-batches that first and last delivered it.

    A streaming aggregation keyed by event id; its state keeps one entry per
    event id, so each micro-batch looks up only the ids it carries, however
    long the log has grown. In update mode a micro-batch emits the ids it
    delivered; those whose first and last batch are this one are new.
    """
    others = [c for c in LOG_COLUMNS if c != "event_id"]
    return (deliveries.withColumn("_bt", F.current_timestamp())
            .groupBy("event_id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in others]),
                          F.struct(F.col("received_at"), *[F.col(c) for c in others if c != "received_at"]))
                 .alias("_r"),
                 F.min("_bt").alias("_first"), F.max("_bt").alias("_last")))


def late_batch(out: str):
    """The foreachBatch function that counts late deliveries per day of ts."""
    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("late_deliveries"))
         .withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{out}/late"))
    return process


def access_log_batch(out: str, hourly: bool = False, sessions: bool = False, delay_us: int = MICROS_PER_DAY):
    """The foreachBatch function of the access log, over :func:`first_deliveries`.

    Per batch: the events first delivered in this batch are appended to
    ``log`` (by day of ts). With ``hourly`` they are added to the counts of
    their hours, see :func:`count_hours`; with ``sessions`` the login sessions
    the new events touch are rebuilt.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.filter(F.col("_first") == F.col("_last"))
               .select("event_id", "_r.*").select(*LOG_COLUMNS).withColumn("day", F.to_date("ts"))).persist()
        try:
            write_days(new, f"{out}/log", batch_id)
            days = batch_days(new) if sessions else []
            if hourly and not new.isEmpty():
                count_hours(new, out, batch_id, delay_us)
        finally:
            new.unpersist()
        if sessions and days:
            new_ids = read_days(spark, f"{out}/log", days).filter(F.col("batch") == batch_id)
            update_sessions(spark, out, new_ids, batch_id)
    return process


HOUR_COLUMNS = ["table_name", "action", "hour", "events", "rows_touched"]
MICROS_PER_HOUR = 3_600_000_000


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("table_name", "action", "hour").agg(
        F.sum("events").alias("events"), F.sum("rows_touched").alias("rows_touched"))


def _clock(spark: SparkSession, out: str, batches: int, delay_us: int) -> int | None:
    """The start of the last hour that is over after the first ``batches`` batches, in microseconds.

    An hour is over once something was received after the last moment at
    which a delivery for it still counts.
    """
    clock = read_store(spark, f"{out}/clock")
    seen = clock.where(F.col("batch") < batches).agg(F.max("seen_us")).first()[0] if clock is not None else None
    return None if seen is None else (seen - delay_us) // MICROS_PER_HOUR * MICROS_PER_HOUR - MICROS_PER_HOUR


def count_hours(new: DataFrame, out: str, batch_id: int, delay_us: int) -> None:
    """Count a batch's new events per hour, and emit the hours that are over.

    ``hour_parts`` keeps what each batch adds to each hour, so no event is read
    twice. An hour's total goes to ``hourly`` once, in the batch after which it
    can't change any more. Should files come in another order than they were
    received in, an hour that gets more events after that is emitted again.
    """
    spark = new.sparkSession
    parts = new.groupBy("table_name", "action", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("rows_touched").alias("rows_touched")).withColumn("day", F.to_date("hour"))
    write_days(parts, f"{out}/hour_parts", batch_id)
    (new.agg(F.max(F.unix_micros("received_at")).alias("seen_us")).withColumn("batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/clock"))
    before, now = _clock(spark, out, batch_id, delay_us), _clock(spark, out, batch_id + 1, delay_us)
    before, now = (before if before is not None else -1 << 60), max(now, before or now)
    stored = spark.read.parquet(f"{out}/hour_parts").where(F.col("batch") <= batch_id)
    at, day_of = F.unix_micros("hour"), lambda us: F.to_date(F.timestamp_micros(F.lit(us)))
    over = (at > before) & (at <= now) & (F.col("day") <= day_of(now))
    if before > -1 << 60:
        over &= F.col("day") >= day_of(before)
    again = [r[0] for r in stored.where((F.col("batch") == batch_id) & (at <= before)).select(at).distinct().collect()]
    if again:
        over |= at.isin(again) & F.col("day").isin([day_of(us) for us in again])
    (_add_up(stored.where(over)).withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/hourly"))


def run_access_log(spark: SparkSession, folder: str, out: str, files_per_trigger: int | None = None,
                   hourly: bool = False, sessions: bool = False, delay_us: int = MICROS_PER_DAY) -> None:
    """Read table_accesses from ``folder`` as a stream and keep the log in ``out``.

    Two queries over the same source, each with its own checkpoint: late
    deliveries are counted per day; the others go through
    :func:`first_deliveries` and the new events are logged.
    """
    src = stream_table(spark, folder, "table_accesses", TABLE_ACCESSES, files_per_trigger)
    late = is_late(F.col("received_at"), F.col("ts"), delay_us)
    run_until_done(src.filter(late), late_batch(out), f"{out}/_checkpoint/late")
    run_until_done(first_deliveries(src.filter(~late)), access_log_batch(out, hourly, sessions, delay_us),
                   f"{out}/_checkpoint/log", output_mode="update")


def read_log(spark: SparkSession, out: str) -> DataFrame:
    log = read_store(spark, f"{out}/log")
    if log is None:
        return spark.createDataFrame([], TABLE_ACCESSES)
    return log.select(*LOG_COLUMNS)


def read_late(spark: SparkSession, out: str) -> DataFrame:
    late = read_store(spark, f"{out}/late")
    if late is None:
        return spark.createDataFrame([], "day date, late_deliveries bigint")
    return late.groupBy("day").agg(F.sum("late_deliveries").alias("late_deliveries"))


HOURS = "table_name string, action string, hour timestamp, events bigint, rows_touched bigint"


def read_final_hours(spark: SparkSession, out: str) -> DataFrame:
    """The counts of the hours that are over."""
    if not store.exists(spark, f"{out}/hourly"):
        return spark.createDataFrame([], HOURS)
    emitted = spark.read.schema(f"{HOURS}, batch bigint").parquet(f"{out}/hourly")
    return latest_snapshot(emitted, ["table_name", "action", "hour"]).select(*HOUR_COLUMNS)


def read_hourly(spark: SparkSession, out: str, delay_us: int = MICROS_PER_DAY) -> DataFrame:
    """The counts of all hours: those that are over, and what the open ones have so far."""
    now = _clock(spark, out, 1 << 60, delay_us)
    if now is None:
        return spark.createDataFrame([], HOURS)
    parts = spark.read.parquet(f"{out}/hour_parts").where(
        (F.unix_micros("hour") > now) & (F.col("day") >= F.to_date(F.timestamp_micros(F.lit(now)))))
    return read_final_hours(spark, out).unionByName(_add_up(parts))


# Silence between two events that ends a login session, in microseconds.
SESSION_GAP_US = 30 * 60 * 1_000_000

SESSION_COLUMNS = ["login", "session_start", "session_end", "events", "tables"]


def sessions_of(events: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions of logins: a new session starts when an event comes more than
    the gap after the previous one. session_end is the last event plus the gap.

    Built in two steps so that a login holding a large share of the events
    is never sorted whole in one task: Spark's session windows are first
    formed inside each (login, hour), where partial aggregation keeps only
    counts and table sets; the partial sessions, a few per login and hour,
    are then chained across hours by a running maximum of their last event.
    """
    from pyspark.sql import Window
    parts = (events.groupBy("login", F.date_trunc("hour", "ts").alias("_hour"),
                            F.session_window("ts", f"{gap_us} microseconds").alias("_w"))
             .agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("_n"),
                  F.collect_set("table_name").alias("_t")))
    w = Window.partitionBy("login").orderBy("_lo", "_hi")
    seen_hi = F.max(F.unix_micros("_hi")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_new", F.when(seen_hi.isNull() | (F.unix_micros("_lo") - seen_hi > F.lit(gap_us)), 1)
                             .otherwise(0))
    parts = parts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("login", "_sid").agg(
        F.min("_lo").alias("session_start"),
        F.timestamp_micros(F.max(F.unix_micros("_hi")) + F.lit(gap_us)).alias("session_end"),
        F.sum("_n").cast("bigint").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_t")))).cast("bigint").alias("tables")).select(
        *SESSION_COLUMNS)


def _day_span(lo, hi) -> list:
    import datetime as dt
    out, d = [], lo
    while d <= hi:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def update_sessions(spark: SparkSession, out: str, new_events: DataFrame, batch_id: int,
                    gap_us: int = SESSION_GAP_US) -> None:
    """Rebuild the sessions that a batch's new events touch.

    For each login with new events, every stored session within the gap of
    the new events' time span is taken out and rebuilt, together with the
    new events, from the logged events of that span; the rebuilt sessions
    and the removals are written as this batch's snapshot.
    """
    ne = new_events.filter(F.col("login").isNotNull())
    span = ne.groupBy("login").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    gap = F.expr(f"INTERVAL {gap_us} MICROSECONDS")
    old = read_store(spark, f"{out}/sessions")
    if old is not None:
        cur = latest_snapshot(old.drop("day"), ["login", "session_start"]).filter(F.col("put"))
        hit = cur.join(span, "login").filter(
            (F.col("session_start") - gap <= F.col("_hi")) & (F.col("session_end") >= F.col("_lo")))
        hit = hit.select(*SESSION_COLUMNS).persist()
        rng = span.join(hit.groupBy("login").agg(F.min("session_start").alias("_slo"),
                                                 F.max("session_end").alias("_shi")), "login", "left")
        rng = rng.select("login", F.least("_lo", F.coalesce("_slo", "_lo")).alias("_lo"),
                         F.greatest("_hi", F.coalesce("_shi", "_hi")).alias("_hi"))
    else:
        hit = None
        rng = span
    rng = rng.persist()
    b = rng.agg(F.min("_lo"), F.max("_hi")).first()
    if b[0] is None:
        rng.unpersist()
        return
    days = _day_span(b[0].date(), b[1].date())
    logged = read_days(spark, f"{out}/log", days)
    ev = logged.join(rng, "login").filter((F.col("ts") >= F.col("_lo")) & (F.col("ts") <= F.col("_hi")))
    rebuilt = sessions_of(ev.select("event_id", "login", "ts", "table_name"), gap_us).withColumn("put", F.lit(True))
    snap = rebuilt
    if hit is not None:
        gone = hit.join(rebuilt.select("login", "session_start"), ["login", "session_start"], "left_anti")
        snap = rebuilt.unionByName(gone.withColumn("put", F.lit(False)))
    (snap.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/sessions"))
    rng.unpersist()
    if hit is not None:
        hit.unpersist()


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    s = read_store(spark, f"{out}/sessions")
    if s is None:
        return spark.createDataFrame([], "login string, session_start timestamp, session_end timestamp, "
                                         "events bigint, tables bigint")
    return latest_snapshot(s, ["login", "session_start"]).filter(F.col("put")).select(*SESSION_COLUMNS)
