"""Totals at every level of detail, from small results kept per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 to this power registers a sketch: distinct numbers are within 5 % with a wide margin.
SKETCH_BITS = 14


def daily_counts(events: DataFrame, dimensions: list[str], who: str) -> DataFrame:
    """Per combination of ``dimensions``: ``events`` and ``people``, a sketch of the different non-null ``who``.

    Results of different days add up without the events, so a new day needs its own events only.
    """
    return events.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg(who, SKETCH_BITS).alias("people"))


def totals_by_level(counts: DataFrame, dimensions: list[str], distinct: str) -> DataFrame:
    """``counts`` of :func:`daily_counts` totalled for each subset of ``dimensions``.

    ``grouped_by`` names the subset, joined with commas (empty for the grand
    total); the other dimensions are null. A null within the subset is a
    value of its own. ``events`` is exact, ``distinct`` an estimate.
    """
    inside = F.array_compact(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions]))
    return counts.cube(*dimensions).agg(
        F.array_join(inside, ",").alias("grouped_by"), F.sum("events").alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double"), F.lit(0.0)).alias(distinct)) \
        .select("grouped_by", *dimensions, "events", distinct)
