"""Jobs over the change feed (row_changes) and its context policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import emails as EM
from rowkeeper.operators import changes as C
from rowkeeper.operators.asof import join_as_of
from rowkeeper.operators.keys import latest_per_key
from rowkeeper.plans.common import COPY_COLUMNS, load
from rowkeeper.session import run_dir
from rowkeeper.sources import store

VALUES = ["email", "phone", "status", "balance"]
ORDER = ["seq", "change_id"]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes: rows repeated under one change_id are exact copies."""
    return load(spark, folder, "row_changes").distinct()


def start_state(spark: SparkSession, folder: str) -> DataFrame:
    """accounts_copy with a repeated key reduced to its later updated_at."""
    copy = load(spark, folder, "accounts_copy").select(*COPY_COLUMNS)
    return latest_per_key(copy, ["account_id"], [F.col("updated_at")])


def assessed(spark: SparkSession, folder: str) -> DataFrame:
    return C.guard_changes(feed(spark, folder), load(spark, folder, "context_policy"))


def guard_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each change's context may make its operation, and why not."""
    return assessed(spark, folder).select("change_id", "account_id", "op", "context", "accepted", "reason")


def rejected_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected changes per context, operation and reason."""
    rej = assessed(spark, folder).filter(~F.col("accepted"))
    return rej.groupBy("context", "op", "reason").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"))


def latest_change_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's latest change (greatest seq, then change_id) and its count of changes."""
    ch = feed(spark, folder)
    cols = ["change_id", "op", "context", "seq", "changed_at", *VALUES]
    last = ch.groupBy("account_id").agg(
        F.max_by(F.struct(*cols), F.struct("seq", "change_id")).alias("r"),
        F.count(F.lit(1)).alias("changes"))
    return last.select("account_id", *[F.col(f"r.{c}").alias(c) for c in cols], "changes")


def _apply(spark: SparkSession, folder: str, accepted: DataFrame) -> DataFrame:
    summary = C.summarize_feed(accepted, "account_id", ORDER, VALUES, "changed_at")
    return C.apply_summary(start_state(spark, folder), summary, "account_id", VALUES, "updated_at",
                           "changed_at", [], "synced_at")


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole feed, whatever its context, and publish the new copy."""
    new = _apply(spark, folder, feed(spark, folder))
    path = store.publish_version(new, f"{run_dir(spark, 'apply_changes')}/accounts_copy")
    return spark.read.parquet(path)


def guarded_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the changes the policy accepts (batch form of the guarded stream)."""
    return _apply(spark, folder, assessed(spark, folder).filter("accepted").drop("accepted", "reason"))


def account_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of each account from the copy and the accepted changes."""
    acc = assessed(spark, folder).filter("accepted")
    hist = C.version_history(start_state(spark, folder), acc, "account_id", ORDER, VALUES,
                             "updated_at", "changed_at", "change_id")
    hist = hist.select("account_id", F.col("version").cast("int"), *VALUES, "valid_from", "valid_to", "change_id")
    out = f"{run_dir(spark, 'account_history_versions')}/history"
    hist.write.parquet(out)
    return spark.read.parquet(out)


def ticket_account_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket with its account's contact data, status and balance when it was opened.

    The latest accepted change made until then tells them; without one, the
    account's row in accounts_copy does. ``existed`` is false where there was
    no account, and for tickets without one.
    """
    accepted = assessed(spark, folder).where("accepted")
    tickets = load(spark, folder, "tickets").select("ticket_id", "account_id", "opened_at")
    found = join_as_of(tickets, accepted, ["account_id"], "opened_at", "changed_at", ORDER, ["op", *VALUES], "change")
    start = start_state(spark, folder).select(F.col("account_id").alias("_id"), F.struct(*VALUES).alias("start"))
    found = found.join(start, F.col("account_id") == F.col("_id"), "left")
    changed = F.col("change").isNotNull()
    existed = F.when(changed, F.col("change.op") != "delete").otherwise(F.col("start").isNotNull())
    return found.select("ticket_id", "account_id", "opened_at", existed.alias("existed"), "change.change_id", *[
        F.when(existed, F.when(changed, F.col(f"change.{c}")).otherwise(F.col(f"start.{c}"))).alias(c) for c in VALUES])


TICKET_ACCOUNT_STATE_SQL = """
WITH accepted AS (
  SELECT DISTINCT c.* FROM row_changes c JOIN context_policy p ON c.context = p.context AND c.op = p.op),
last AS (
  SELECT t.ticket_id, c.* FROM tickets t JOIN accepted c ON c.account_id = t.account_id AND c.changed_at <= t.opened_at
  QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY c.seq DESC, c.change_id DESC) = 1),
start AS (
  SELECT * FROM accounts_copy QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) = 1)
SELECT t.ticket_id, t.account_id, t.opened_at,
  CASE WHEN l.ticket_id IS NOT NULL THEN l.op <> 'delete' ELSE s.account_id IS NOT NULL END AS existed, l.change_id,
  CASE WHEN l.ticket_id IS NULL THEN s.email WHEN l.op <> 'delete' THEN l.email END AS email,
  CASE WHEN l.ticket_id IS NULL THEN s.phone WHEN l.op <> 'delete' THEN l.phone END AS phone,
  CASE WHEN l.ticket_id IS NULL THEN s.status WHEN l.op <> 'delete' THEN l.status END AS status,
  CASE WHEN l.ticket_id IS NULL THEN s.balance WHEN l.op <> 'delete' THEN l.balance END AS balance
FROM tickets t LEFT JOIN last l ON l.ticket_id = t.ticket_id LEFT JOIN start s ON s.account_id = t.account_id
"""


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and update/delete changes that point to no account."""
    ids = load(spark, folder, "accounts").select("account_id")
    t = (load(spark, folder, "tickets").filter(F.col("account_id").isNotNull())
         .join(ids, "account_id", "left_anti")
         .select(F.lit("tickets").alias("source_table"), F.col("ticket_id").alias("source_id"), "account_id"))
    c = (load(spark, folder, "row_changes").filter(F.col("op").isin("update", "delete"))
         .select("change_id", "account_id").distinct()
         .join(ids, "account_id", "left_anti")
         .select(F.lit("row_changes").alias("source_table"), F.col("change_id").alias("source_id"), "account_id"))
    return t.unionByName(c)


def normalize_emails(spark: SparkSession, folder: str, drop_tag: bool = True) -> DataFrame:
    """Normalised addresses of the change feed, split into local part and domain."""
    ch = load(spark, folder, "row_changes").select("change_id", "email").distinct()
    return EM.normalize_emails(ch, "email", drop_tag).drop("email")


GUARD_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM row_changes),
pol AS (SELECT DISTINCT context, op FROM context_policy)
SELECT change_id, account_id, ch.op, ch.context,
       (p.context IS NOT NULL) AS accepted,
       CASE WHEN p.context IS NOT NULL THEN 'ok'
            WHEN ch.context IS NULL THEN 'no_context'
            WHEN ch.context NOT IN (SELECT context FROM context_policy) THEN 'unknown_context'
            ELSE 'op_not_allowed' END AS reason
FROM ch LEFT JOIN pol p ON p.context = ch.context AND p.op = ch.op
"""

REJECTED_CHANGE_SUMMARY_SQL = f"""
WITH g AS ({GUARD_CHANGES_SQL}),
r AS (SELECT DISTINCT c.*, g.reason FROM row_changes c JOIN g USING (change_id) WHERE NOT g.accepted)
SELECT context, op, reason, CAST(count(DISTINCT change_id) AS BIGINT) AS changes,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM r GROUP BY context, op, reason
"""

LATEST_CHANGE_PER_ACCOUNT_SQL = """
WITH ch AS (SELECT DISTINCT * FROM row_changes)
SELECT account_id, change_id, op, context, seq, changed_at, email, phone, status, balance,
       CAST(count(*) OVER (PARTITION BY account_id) AS BIGINT) AS changes
FROM ch
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC, change_id DESC) = 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'tickets' AS source_table, ticket_id AS source_id, account_id FROM tickets
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT DISTINCT 'row_changes', change_id, account_id FROM row_changes
WHERE op IN ('update', 'delete') AND account_id NOT IN (SELECT account_id FROM accounts)
"""

NORMALIZE_EMAILS_SQL = r"""
WITH ch AS (SELECT DISTINCT change_id, email FROM row_changes),
n AS (SELECT change_id, lower(trim(email, E' \t\r\n')) AS email_norm FROM ch),
v AS (SELECT change_id, email_norm,
             coalesce(regexp_full_match(email_norm, '[^@\s]+@[^@\s]+\.[^@\s]+'), false) AS is_valid FROM n)
SELECT change_id, email_norm, is_valid,
       CASE WHEN is_valid THEN split_part(split_part(email_norm, '@', 1), '+', 1) END AS local_part,
       CASE WHEN is_valid THEN split_part(email_norm, '@', 2) END AS domain,
       CASE WHEN is_valid THEN split_part(split_part(email_norm, '@', 1), '+', 1) || '@' || split_part(email_norm, '@', 2) END AS email_out
FROM v
"""

# Replays the feed key by key in order with a recursive walk; an independent
# statement of the same result as the aggregate-based apply.
_REPLAY_SQL = """
WITH RECURSIVE
start AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) rn
                              FROM accounts_copy) WHERE rn = 1),
ch AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq, change_id) AS k
       FROM (SELECT DISTINCT * FROM row_changes) __ACCEPTED__),
keys AS (SELECT account_id FROM start UNION SELECT account_id FROM ch),
walk(account_id, k, present, login, full_name, email, phone, birth_date, city, balance, status,
     created_at, updated_at, note, synced_at) AS (
  SELECT k.account_id, 0, s.account_id IS NOT NULL, s.login, s.full_name, s.email, s.phone, s.birth_date,
         s.city, s.balance, s.status, s.created_at, s.updated_at, s.note, s.synced_at
  FROM keys k LEFT JOIN start s USING (account_id)
  UNION ALL
  SELECT w.account_id, c.k,
         c.op <> 'delete',
         CASE WHEN c.op <> 'delete' AND w.present THEN w.login END,
         CASE WHEN c.op <> 'delete' AND w.present THEN w.full_name END,
         CASE WHEN c.op <> 'delete' THEN c.email END,
         CASE WHEN c.op <> 'delete' THEN c.phone END,
         CASE WHEN c.op <> 'delete' AND w.present THEN w.birth_date END,
         CASE WHEN c.op <> 'delete' AND w.present THEN w.city END,
         CASE WHEN c.op <> 'delete' THEN c.balance END,
         CASE WHEN c.op <> 'delete' THEN c.status END,
         CASE WHEN c.op <> 'delete' AND w.present THEN w.created_at END,
         CASE WHEN c.op <> 'delete' THEN c.changed_at END,
         CASE WHEN c.op <> 'delete' AND w.present THEN w.note END,
         NULL
  FROM walk w JOIN ch c ON c.account_id = w.account_id AND c.k = w.k + 1
)
SELECT account_id, login, full_name, email, phone, birth_date, city, balance, status,
       created_at, updated_at, note, synced_at
FROM walk
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY k DESC) = 1 AND present
"""

APPLY_CHANGES_SQL = _REPLAY_SQL.replace("__ACCEPTED__", "")

GUARDED_CHANGE_STREAM_SQL = _REPLAY_SQL.replace(
    "__ACCEPTED__", "c WHERE EXISTS (SELECT 1 FROM context_policy p WHERE p.context = c.context AND p.op = c.op)")
