"""As-of joins: what was true of a key when something happened to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.running import running_totals, spread_rows


def join_as_of(events: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, order: list[str],
               values: list[str], name: str = "version") -> DataFrame:
    """Each row of ``events`` with the version of its key that held at its time.

    Of the versions with ``since`` at or before ``at``, the one with the
    greatest ``order`` counts. Its ``order`` and ``values`` are added as the
    struct ``name``, null where there is none. Every event gives one row;
    events and versions with a null key find nothing.

    Both sides are put in order of key and time together, and the best
    version so far is carried along, so no event meets more than one
    version, and a key with a large share of the rows spreads over many tasks.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    version = F.struct(*[F.col(c) for c in [*order, *values]])
    both = versions.where(known & F.col(since).isNotNull()).select(*keys, F.col(since).alias("_time"), F.lit(0).alias("_side"), version.alias("_version")) \
        .unionByName(events.where(known).select(*keys, F.col(at).alias("_time"), F.lit(1).alias("_side"), F.struct(*events.columns).alias("_event")),
                     allowMissingColumns=True)
    steps = ["_time", "_side"]
    found = running_totals(spread_rows(both, keys, steps), keys, steps, {name: ("max", F.col("_version"))})
    found = found.where("_side = 1").select("_event.*", name)
    return found.unionByName(events.where(~known), allowMissingColumns=True)
