"""Streaming jobs over the access log and the change feed.

Each job reads its table as a stream with a declared schema, processes
everything available, and returns the table the stream keeps. Outputs and
checkpoints live in the folder ``out``: a job called again with the same one
goes on where it stopped, without counting twice. Without it, a job begins
anew in a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.plans.change_jobs import start_state
from rowkeeper.plans.common import COPY_COLUMNS, load
from rowkeeper.session import run_dir, use_utc
from rowkeeper.streaming import access as SA
from rowkeeper.streaming import changes as SC
from rowkeeper.streaming import unlogged as SU


def access_log_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append-only access log: each event once, late deliveries left out and
    counted per day in the side table ``late``."""
    use_utc(spark)
    out = out or run_dir(spark, "access_log_stream")
    SA.run_access_log(spark, folder, out)
    return SA.read_log(spark, out)


def access_counts_hourly_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Logged accesses and rows touched per table, action and hour."""
    use_utc(spark)
    out = out or run_dir(spark, "access_counts_hourly_stream")
    SA.run_access_log(spark, folder, out, hourly=True)
    return SA.read_hourly(spark, out)


def login_sessions_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sessions of each login, split by 30 minutes of silence."""
    use_utc(spark)
    out = out or run_dir(spark, "login_sessions_stream")
    SA.run_access_log(spark, folder, out, sessions=True)
    return SA.read_sessions(spark, out)


def _feed(spark: SparkSession, folder: str, job: str, out: str | None, **outputs) -> str:
    use_utc(spark)
    out = out or run_dir(spark, job)
    SC.run_change_feed(spark, folder, out, load(spark, folder, "context_policy"),
                       start_state(spark, folder).select(*COPY_COLUMNS), **outputs)
    return out


def rejected_changes_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The quarantine of refused changes, each change once."""
    out = _feed(spark, folder, "rejected_changes_stream", out)
    return SC.read_quarantine(spark, out)


def change_volume_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct changes and accounts per day of change, context and operation."""
    out = _feed(spark, folder, "change_volume_stream", out, volume=True)
    return SC.read_volume(spark, out)


def guarded_change_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """accounts_copy after the accepted changes; refused ones quarantined."""
    out = _feed(spark, folder, "guarded_change_stream", out, apply=True)
    copy = SC.read_copy(spark, out)
    return copy if copy is not None else start_state(spark, folder).select(*COPY_COLUMNS)


def change_audit_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every cell the accepted changes alter, with old and new value."""
    out = _feed(spark, folder, "change_audit_stream", out, audit=True)
    return SC.read_audit(spark, out)


def unlogged_changes_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted changes that no logged write by the account's login accompanied
    within ten minutes: changes made past the access log."""
    use_utc(spark)
    out = out or run_dir(spark, "unlogged_changes_stream")
    SU.run_unlogged_changes(spark, folder, out, load(spark, folder, "context_policy"), load(spark, folder, "accounts"))
    return SU.read_unlogged(spark, out)


LOGGED_EVENTS_SQL = """
SELECT * FROM table_accesses
WHERE epoch_us(received_at) - epoch_us(ts) <= 86400000000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts, login, host, app_name, table_name,
                                        action, rows_touched, duration_ms) = 1
"""

ACCESS_LOG_STREAM_SQL = LOGGED_EVENTS_SQL

ACCESS_COUNTS_HOURLY_STREAM_SQL = f"""
SELECT table_name, action, date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(rows_touched) AS BIGINT) AS rows_touched
FROM ({LOGGED_EVENTS_SQL}) GROUP BY ALL
"""

LOGIN_SESSIONS_STREAM_SQL = f"""
WITH e AS (SELECT * FROM ({LOGGED_EVENTS_SQL}) WHERE login IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY login ORDER BY ts, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY login ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT login, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT table_name) AS BIGINT) AS tables
FROM s GROUP BY login, sid
"""

_GUARD_SQL = """
WITH ch AS (SELECT DISTINCT * FROM row_changes),
pol AS (SELECT DISTINCT context, op FROM context_policy)
SELECT ch.*, (p.context IS NOT NULL) AS accepted,
       CASE WHEN p.context IS NOT NULL THEN 'ok'
            WHEN ch.context IS NULL THEN 'no_context'
            WHEN ch.context NOT IN (SELECT context FROM context_policy) THEN 'unknown_context'
            ELSE 'op_not_allowed' END AS reason
FROM ch LEFT JOIN pol p ON p.context = ch.context AND p.op = ch.op
"""

REJECTED_CHANGES_STREAM_SQL = f"""
SELECT change_id, account_id, op, context, seq, changed_at, email, phone, status, balance, reason
FROM ({_GUARD_SQL}) WHERE NOT accepted
"""

CHANGE_VOLUME_STREAM_SQL = """
SELECT CAST(changed_at AS DATE) AS day, context, op, CAST(count(DISTINCT change_id) AS BIGINT) AS changes,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM row_changes GROUP BY ALL
"""

UNLOGGED_CHANGES_STREAM_SQL = f"""
SELECT c.change_id, c.account_id, a.login, c.op, c.context, c.changed_at
FROM ({_GUARD_SQL}) c LEFT JOIN accounts a ON a.account_id = c.account_id
WHERE c.accepted AND NOT EXISTS (
    SELECT 1 FROM table_accesses t WHERE t.login = a.login AND t.action <> 'select'
    AND epoch_us(t.received_at) - epoch_us(t.ts) <= 86400000000
    AND abs(epoch_us(t.ts) - epoch_us(c.changed_at)) <= 600000000)
"""
