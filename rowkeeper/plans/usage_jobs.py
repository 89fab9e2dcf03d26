"""How tables are used: rights and accesses, locks that made others wait, indexes that filters need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.plans.common import load

CHANGES = ["insert", "update", "delete"]


def grant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per login and table: its rights, and how many accesses no right covered.

    A right covers accesses of its kind from the time it was granted. Repeated
    rights and deliveries count once; accesses without a login are left out.
    """
    pair = ["login", "table_name"]
    grants = load(spark, folder, "grants")
    # of repeated rights only the earliest matters, so each pair has one small map of them
    first = grants.groupBy(*pair, "permission").agg(F.min("granted_at").alias("since"))
    rights = first.groupBy(*pair).agg(F.map_from_entries(F.collect_list(F.struct("permission", "since"))).alias("since"))
    log = load(spark, folder, "table_accesses").where("login IS NOT NULL").select(*pair, "event_id", "action", "ts")
    covered = F.coalesce(F.col("since")[F.col("action")] <= F.col("ts"), F.lit(False))
    per_event = log.join(rights, pair, "left").groupBy(*pair, "event_id").agg(
        F.max(~covered).alias("out"), F.max(F.when(~covered, F.col("ts"))).alias("out_ts"))
    used = per_event.groupBy(*pair).agg(F.count("*").alias("accesses"), F.count_if("out").alias("outside"),
                                        F.max("out_ts").alias("last_outside"))
    has = lambda kinds: F.coalesce(F.arrays_overlap(F.map_keys("since"), F.array(*map(F.lit, kinds))), F.lit(False))
    return rights.join(used, pair, "full").select(
        *pair, has(["select"]).alias("can_read"), has(CHANGES).alias("can_change"),
        F.coalesce("accesses", F.lit(0)).alias("accesses"), F.coalesce("outside", F.lit(0)).alias("outside"), "last_outside",
        (F.coalesce("outside", F.lit(0)) == 0).alias("stayed_inside"))


GRANT_REPORT_SQL = """
WITH a AS (SELECT login, table_name, event_id, ts, NOT EXISTS (
    SELECT 1 FROM grants g WHERE g.login = t.login AND g.table_name = t.table_name AND g.permission = t.action
    AND g.granted_at <= t.ts) AS out FROM table_accesses t WHERE login IS NOT NULL),
u AS (SELECT login, table_name, count(DISTINCT event_id) AS accesses, count(DISTINCT event_id) FILTER (out) AS outside,
    max(ts) FILTER (out) AS last_outside FROM a GROUP BY ALL),
r AS (SELECT login, table_name, bool_or(permission = 'select') AS r, bool_or(permission IN ('insert', 'update', 'delete')) AS c
    FROM grants GROUP BY ALL)
SELECT login, table_name, coalesce(r, false), coalesce(c, false), coalesce(accesses, 0), coalesce(outside, 0), last_outside,
    coalesce(outside, 0) = 0 FROM r FULL JOIN u USING (login, table_name)
"""


def lock_wait_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and hour, the lock requests that waited on another login's change.

    Each request counts once an hour, with its longest wait; ``main_blocker``
    is the login whose changes held up the most of them.
    """
    locks = load(spark, folder, "lock_snapshots")
    # one row for a table and moment with all logins that changed it then
    held = locks.where("waited_ms IS NULL AND lock_mode = 'X'").groupBy("table_name", "ts").agg(
        F.collect_set("login").alias("holders"))
    waiting = locks.where("waited_ms IS NOT NULL").join(held, ["table_name", "ts"]) \
        .withColumn("blockers", F.array_remove("holders", F.col("login"))).where(F.size("blockers") > 0)
    group = ["table_name", "hour"]
    per_lock = waiting.withColumn("hour", F.date_trunc("hour", "ts")).groupBy(*group, "lock_id").agg(
        F.max("waited_ms").alias("waited_ms"), F.max(F.col("lock_mode") == "X").alias("writes"),
        F.collect_set("login").alias("logins"), F.array_distinct(F.flatten(F.collect_set("blockers"))).alias("blockers"))
    waits = per_lock.groupBy(*group).agg(
        F.count("*").alias("waits"), F.count_if("writes").alias("writer_waits"),
        F.size(F.array_distinct(F.flatten(F.collect_set("logins")))).cast("long").alias("waiting_logins"),
        F.sum("waited_ms").alias("waited_ms"))
    blocked = per_lock.select(*group, F.explode("blockers").alias("by")).groupBy(*group, "by").agg(F.count("*").alias("n"))
    main = blocked.groupBy(*group).agg(F.min_by("by", F.struct(-F.col("n"), "by")).alias("main_blocker"))
    return waits.join(main, group)


LOCK_WAIT_REPORT_SQL = """
WITH b AS (SELECT w.*, date_trunc('hour', w.ts) AS hour, h.login AS blocker FROM lock_snapshots w JOIN lock_snapshots h
    ON w.table_name = h.table_name AND w.ts = h.ts AND w.login <> h.login AND h.waited_ms IS NULL AND h.lock_mode = 'X'
    WHERE w.waited_ms IS NOT NULL),
l AS (SELECT table_name, hour, lock_id, max(waited_ms) AS ms FROM b GROUP BY ALL),
m AS (SELECT table_name, hour, blocker, count(DISTINCT lock_id) AS n FROM b
    GROUP BY table_name, hour, blocker
    QUALIFY row_number() OVER (PARTITION BY table_name, hour ORDER BY count(DISTINCT lock_id) DESC, blocker) = 1)
SELECT table_name, hour, count(DISTINCT lock_id), count(DISTINCT lock_id) FILTER (lock_mode = 'X'), count(DISTINCT login),
    (SELECT sum(ms) FROM l WHERE l.table_name = b.table_name AND l.hour = b.hour)::BIGINT,
    (SELECT blocker FROM m WHERE m.table_name = b.table_name AND m.hour = b.hour)
FROM b GROUP BY table_name, hour
"""


def _columns(c: str) -> Column:
    return F.array_distinct(F.array_compact(c))


def index_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per index, how many logged filters could use it; and the filters that no index serves.

    An index can be used by a filter on its first column. Filters are counted
    by table and set of columns first, so indexes meet these few counts only.
    """
    sets = load(spark, folder, "access_filters").select("table_name", F.array_sort(_columns("columns")).alias("filtered")) \
        .where(F.size("filtered") > 0).groupBy("table_name", "filtered").agg(F.count("*").alias("n"))
    indexes = load(spark, folder, "index_definitions").dropDuplicates(["table_name", "index_name"]).select(
        "table_name", "index_name", "is_unique", _columns("columns").alias("keys"))
    firsts = indexes.groupBy("table_name").agg(F.collect_list(F.get("keys", F.lit(0))).alias("firsts"))
    usable = F.size(F.filter(F.coalesce("firsts", F.array()), lambda k: F.array_contains("filtered", k)))
    sets = sets.join(firsts, "table_name", "left").withColumn("usable", usable)
    uses = indexes.alias("i").join(sets.alias("s"), (F.col("i.table_name") == F.col("s.table_name"))
                                   & F.array_contains("filtered", F.get("keys", F.lit(0))), "left")
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    described = uses.groupBy("i.table_name", "index_name", F.array_join("keys", ",").alias("key_columns"), "is_unique").agg(
        total(F.lit(True)).alias("accesses"), total(F.size(F.array_except("keys", "filtered")) == 0).alias("full_matches"),
        total(F.col("usable") == 1).alias("sole_use"))
    zero = F.lit(0).cast("long")
    unserved = sets.where("usable = 0").select(
        "table_name", F.lit(None).cast("string").alias("index_name"), F.array_join("filtered", ",").alias("key_columns"),
        F.lit(None).cast("boolean").alias("is_unique"), F.col("n").alias("accesses"), zero.alias("full_matches"), zero.alias("sole_use"))
    changes = load(spark, folder, "table_accesses").where("action != 'select'").select("table_name", "event_id").distinct() \
        .groupBy("table_name").agg(F.count("*").alias("changes"))
    return described.unionByName(unserved).join(changes, "table_name", "left").withColumn("changes", F.coalesce("changes", zero))


INDEX_USAGE_REPORT_SQL = """
WITH f AS (SELECT event_id, table_name, list_sort(list_distinct(columns)) AS s FROM access_filters
    WHERE len(list_distinct(columns)) > 0),
k AS (SELECT DISTINCT table_name, index_name, is_unique, position, col FROM (
    SELECT *, unnest(columns) AS col, generate_subscripts(columns, 1) AS position FROM index_definitions) WHERE col IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, index_name, col ORDER BY position) = 1),
i AS (SELECT table_name, index_name, is_unique, list(col ORDER BY position) AS keys FROM k GROUP BY ALL),
c AS (SELECT table_name, count(DISTINCT event_id) AS changes FROM table_accesses WHERE action <> 'select' GROUP BY ALL),
u AS (SELECT f.event_id, count(i.index_name) AS n FROM f LEFT JOIN i ON i.table_name = f.table_name AND list_contains(s, keys[1])
    GROUP BY ALL),
a AS (SELECT i.table_name, i.index_name, array_to_string(keys, ',') AS kc, i.is_unique, count(f.event_id) AS n,
    count(f.event_id) FILTER (list_has_all(s, keys)) AS w, count(f.event_id) FILTER (u.n = 1) AS o
    FROM i LEFT JOIN f ON i.table_name = f.table_name AND list_contains(s, keys[1]) LEFT JOIN u ON u.event_id = f.event_id GROUP BY ALL
    UNION ALL SELECT table_name, NULL, array_to_string(s, ','), NULL, count(*), 0, 0 FROM f JOIN u USING (event_id)
    WHERE u.n = 0 GROUP BY table_name, s)
SELECT a.*, coalesce(changes, 0) FROM a LEFT JOIN c USING (table_name)
"""
