"""Access logs: the logged events of a feed that delivers events late or twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def delay_micros(received: Column, ts: Column) -> Column:
    return F.unix_micros(received) - F.unix_micros(ts)


def is_late(received: Column, ts: Column, delay_us: int = MICROS_PER_DAY) -> Column:
    """A delivery is late when it arrives more than the delay after the event."""
    return delay_micros(received, ts) > F.lit(delay_us)


def logged_events(accesses: DataFrame, id_col: str = "event_id", ts_col: str = "ts",
                  received_col: str = "received_at", delay_us: int = MICROS_PER_DAY) -> DataFrame:
    """Each event once, with its earliest delivery that was not late.

    Late deliveries are left out first. The least of the rest, ordered by
    arrival and then by the other columns, is chosen with ``min``, which
    aggregates partially before the shuffle and moves each row once.
    """
    ok = accesses.filter(~is_late(F.col(received_col), F.col(ts_col), delay_us))
    others = [c for c in accesses.columns if c != id_col]
    delivery = F.struct(F.col(received_col), *[F.col(c) for c in others if c != received_col])
    picked = ok.groupBy(id_col).agg(F.min(delivery).alias("_r"))
    return picked.select(id_col, *[F.col(f"_r.{c}").alias(c) for c in others])


def late_report(accesses: DataFrame, id_col: str = "event_id", ts_col: str = "ts",
                received_col: str = "received_at", delay_us: int = MICROS_PER_DAY) -> DataFrame:
    """Late deliveries per day of the event time.

    late_deliveries, late_events (distinct ids), lost_events (ids with no
    delivery in time) and the longest delay in whole seconds. Two partial
    aggregates (late deliveries per event and day, timely deliveries per
    event) meet in a join of one row per event, so an event delivered very
    often never gathers its deliveries in one place.
    """
    d = delay_micros(F.col(received_col), F.col(ts_col))
    late = d > F.lit(delay_us)
    per_day = accesses.filter(late).groupBy(id_col, F.to_date(ts_col).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.floor(d / F.lit(1_000_000))).alias("_delay"))
    timely = accesses.groupBy(id_col).agg(F.count_if(~late).alias("_ok"))
    rows = per_day.join(timely, id_col)
    return rows.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("late_deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("late_events"),
        F.count_if(F.col("_ok") == 0).cast("bigint").alias("lost_events"),
        F.max("_delay").cast("bigint").alias("max_delay_s"))


def duplicate_deliveries(accesses: DataFrame, id_col: str = "event_id", received_col: str = "received_at") -> DataFrame:
    """Events delivered more than once and whether all copies agree outside
    the arrival time (nulls equal to nulls)."""
    others = [c for c in accesses.columns if c not in (id_col, received_col)]
    g = accesses.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(received_col).alias("first_received"),
        F.max(received_col).alias("last_received"),
        F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("_variants"))
    return g.filter(F.col("deliveries") > 1).select(
        id_col, "deliveries", "first_received", "last_received", (F.col("_variants") == 1).alias("consistent"))


def salted_key(c: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt + value; null stays null."""
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), c), 256))
