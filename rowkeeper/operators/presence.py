"""How many are at work on something at once, when each event keeps someone there for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.operators.running import running_totals, spread_rows
from rowkeeper.session import cut_lineage

#: Events are swept in slices of time as long as so many stays.
SLICE = 8


def daily_peaks(events: DataFrame, place: str, who: str, at: str, stay: str = "30 minutes") -> DataFrame:
    """Per ``place`` and day, the most of ``who`` present at one moment, and the first such moment.

    Someone is present from ``at`` of each of their events for ``stay``, its
    end not included, and counts once however many events overlap. Days on
    which someone is present only through an event of the day before count
    too. Events with a null ``who`` or ``at`` are left out. Returns
    ``place``, ``day``, ``peak`` and ``peak_at``.

    Each place is swept in slices of time, so that neither a busy place nor a
    busy visitor is handled in one task. The events are moved once for that.
    Then only one row for each slice goes on, to which those present before
    are added.
    """
    stays = F.expr(f"INTERVAL {stay}")
    until = F.col("_from") + stays
    length = F.unix_micros(F.timestamp_micros(F.lit(0)) + stays) * SLICE

    def slice_of(time: Column) -> Column:
        return F.unix_micros(time) - F.pmod(F.unix_micros(time), length)

    # an event also goes to the slice in which its stay ends, so that each slice has all events that overlap in it
    visits = events.where(F.col(who).isNotNull() & F.col(at).isNotNull()).select(place, who, F.col(at).alias("_from")) \
        .withColumn("_slice", F.explode(F.array_distinct(F.array(slice_of(F.col("_from")), slice_of(until))))) \
        .repartition(place, "_slice")
    own = Window.partitionBy(place, "_slice", who).orderBy("_from")
    visits = visits.select("*", F.lag(until).over(own).alias("_before"), F.lead("_from").over(own).alias("_next"))
    # someone comes with an event that no stay before reaches, and goes if no event follows until its end
    comes = F.col("_before").isNull() | (F.col("_before") < F.col("_from"))
    goes = F.col("_next").isNull() | (F.col("_next") > until)
    # who is there over midnight counts for the next day from its first moment
    midnight = F.date_trunc("day", until - F.expr("INTERVAL 1 MICROSECOND"))
    moves = [F.when(happens & (slice_of(time) == F.col("_slice")), F.struct(time.alias("_time"), F.lit(move).alias("_move")))
             for happens, time, move in ((comes, F.col("_from"), 1), (midnight > F.col("_from"), midnight, 0), (goes, until, -1))]
    moves = visits.select(place, "_slice", F.inline(F.array_compact(F.array(*moves)))).withColumn("day", F.to_date("_time"))
    # all moves of one moment count together
    so_far = Window.partitionBy(place, "_slice", "day").orderBy("_time")
    first = F.max_by(F.struct("_more", "_time"), F.struct("_more", -F.unix_micros("_time")))
    slices = moves.withColumn("_more", F.sum("_move").over(so_far)).groupBy(place, "_slice", "day") \
        .agg(F.sum("_move").alias("_change"), first.alias("_first")).select(place, "_slice", "day", "_change", "_first.*")
    order = ["_slice", "day"]
    levels = running_totals(spread_rows(cut_lineage(slices), [place], order), [place], order, {"_after": ("sum", F.col("_change"))}) \
        .withColumn("peak", F.col("_after") - F.col("_change") + F.col("_more"))
    best = F.max_by(F.struct("peak", "_time"), F.struct("peak", -F.unix_micros("_time")))
    return levels.groupBy(place, "day").agg(best.alias("_best")).where("_best.peak > 0") \
        .select(place, "day", "_best.peak", F.col("_best._time").alias("peak_at"))
