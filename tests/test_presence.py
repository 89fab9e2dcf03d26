"""The most present at once, against counting at every moment."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from rowkeeper.operators import presence
from rowkeeper.operators.access import logged_events

START = datetime(2026, 1, 1, 20, tzinfo=timezone.utc)


def peaks(events, stay):
    """By counting who is there whenever someone comes, and at midnight."""
    visits, best = defaultdict(set), {}
    for place, who, at in events:
        if who is not None and at is not None:
            visits[place].add((who, at))
    for place, seen in visits.items():
        nights = {(at + stay).replace(hour=0, minute=0) for _, at in seen}
        for moment in sorted({at for _, at in seen} | nights):
            n = len({who for who, at in seen if at <= moment < at + stay})
            if n > best.get((place, moment.date()), (0,))[0]:
                best[place, moment.date()] = n, moment
    return {(*k, *v) for k, v in best.items()}


@pytest.mark.parametrize("stay, minutes", [("30 minutes", 30), ("3 hours", 180)])
def test_peaks_equal_counting_at_every_moment(spark, stay, minutes):
    rng = random.Random(5)
    # times in steps of ten minutes, so that stays often touch each other, midnight and the ends of slices
    events = [(rng.choice(["a", "b", None]), rng.choice(["x", "y", "z", "u", None]),
               rng.choice([None, *[START + timedelta(minutes=10 * rng.randrange(400))] * 20])) for _ in range(500)]
    df = spark.createDataFrame(events + events[:50], "place string, who string, at timestamp")
    got = presence.daily_peaks(df, "place", "who", "at", stay).selectExpr("place", "day", "peak", "unix_seconds(peak_at) AS at").collect()
    assert {(r.place, r.day, r.peak, datetime.fromtimestamp(r.at, timezone.utc)) for r in got} == peaks(events, timedelta(minutes=minutes))
    assert presence.daily_peaks(df.where("who IS NULL"), "place", "who", "at", stay).collect() == []


def test_only_slices_of_time_are_ordered_across_tasks(spark, monkeypatch):
    ordered, spread = [], presence.spread_rows
    monkeypatch.setattr(presence, "spread_rows", lambda df, *by: ordered.append(df.count()) or spread(df, *by))
    df = spark.range(2000).selectExpr("'a' AS place", "id % 50 AS who", "timestamp_seconds(1767261600 + id) AS at")
    assert [r.peak for r in presence.daily_peaks(df, "place", "who", "at").collect()] == [50]
    assert sum(ordered) <= 2


def test_the_earliest_delivery_is_moved_once(spark):
    rows = [(1, 10, 12, "b"), (1, 10, 12, None), (1, 10, 11, "z"), (1, 10, 11, "c"), (2, 5, 6, "a"), (2, 5, 6, None), (3, 0, 90_000, "late"), (4, None, 5, "x")]
    df = spark.createDataFrame(rows, "event_id int, t int, r int, login string") \
        .selectExpr("event_id", "timestamp_seconds(t) AS ts", "timestamp_seconds(r) AS received_at", "login")
    logged = logged_events(df)
    assert logged.columns == df.columns
    assert {(r.event_id, r.login) for r in logged.collect()} == {(1, "c"), (2, None)}
    assert logged._jdf.queryExecution().optimizedPlan().toString().count("struct(") == 1
