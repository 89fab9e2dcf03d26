"""Jobs that compare, repair and synchronise accounts_copy with accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import digests as D
from rowkeeper.operators import keys as K
from rowkeeper.operators import sync as S
from rowkeeper.operators.tableset import sync_report, sync_tables
from rowkeeper.plans.common import ACCOUNT_COMMON, COPY_COLUMNS, load
from rowkeeper.session import run_dir
from rowkeeper.sources import store

KEY = ["account_id"]


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "accounts"), load(spark, folder, "accounts_copy")


def diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys a synchronisation of the copy would insert, update, delete, leave
    alone, or could not handle (conflict: held more than once in the copy)."""
    src, tgt = _pair(spark, folder)
    return S.diff_summary(src, tgt, KEY, ACCOUNT_COMMON)


def diff_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The change set that turns accounts_copy into accounts, old values beside new."""
    src, tgt = _pair(spark, folder)
    return S.diff_tables(src, tgt, KEY, ACCOUNT_COMMON)


def copy_digest_check(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Where accounts_copy differs from accounts, by digests of small key ranges.

    Both sides' digests are written as tables, from which a later check can
    start. Only the rows of ranges that differ are compared with each other.
    """
    out, sides = run_dir(spark, "copy_digest_check"), []
    pair = _pair(spark, folder)
    for name, df in zip(("source", "copy"), pair):
        D.range_digests(df, "account_id", ACCOUNT_COMMON, width).write.parquet(f"{out}/{name}_digests")
        sides.append(spark.read.parquet(f"{out}/{name}_digests"))
    ranges = D.differing_ranges(*sides)
    changes = S.diff_tables(*[D.rows_in_ranges(df, "account_id", width, ranges) for df in pair], KEY, ACCOUNT_COMMON)
    keys = changes.groupBy(D.range_of("account_id", width).alias("range_start")).agg(F.count(F.lit(1)).alias("differing_keys"))
    source, copy = [df.withColumnsRenamed({"rows": f"{n}_rows", "digest": f"{n}_digest"}) for n, df in zip(("source", "copy"), sides)]
    return source.join(copy, "range_start", "full_outer").join(keys, "range_start", "left") \
        .na.fill(0, ["source_rows", "copy_rows", "differing_keys"]) \
        .select("range_start", "source_rows", "copy_rows", "source_digest", "copy_digest", "differing_keys",
                (F.col("differing_keys") == 0).alias("is_equal"))


def diff_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every changed cell of keys held once on both sides, values as text."""
    src, tgt = _pair(spark, folder)
    return S.diff_cells(src, tgt, KEY, ACCOUNT_COMMON)


def changed_cells_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Changed cells per column, and how many of them differ only in case or
    blanks at the ends."""
    cells = diff_cells(spark, folder)
    soft = (cells.old_value.isNotNull() & cells.new_value.isNotNull()
            & (F.lower(F.trim(cells.old_value)) == F.lower(F.trim(cells.new_value))))
    strings = [c for c in ACCOUNT_COMMON if c not in ("birth_date", "balance", "created_at", "updated_at")]
    soft = soft & F.col("column_name").isin(strings)
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(soft).cast("bigint").alias("differs_in_case_or_blanks"))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Copy keys that are null or held more than once."""
    return K.key_violations(load(spark, folder, "accounts_copy"), KEY)


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Which column sets of accounts_copy could serve as a key."""
    sets = [["account_id"], ["login"], ["email"], ["account_id", "updated_at"], ["login", "email"],
            ["full_name", "birth_date"]]
    return K.key_candidates(load(spark, folder, "accounts_copy"), sets)


def copy_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """accounts_copy with every key held once: the latest updated row wins
    (then latest synced_at, then greatest balance). Dropped rows go to a side
    table; the repaired table is published as a new version."""
    copy = load(spark, folder, "accounts_copy")
    order = [F.col("updated_at"), F.col("synced_at"), F.col("balance")]
    kept = K.latest_per_key(copy, KEY, order)
    out = run_dir(spark, "copy_key_repair")
    dropped = copy.exceptAll(kept)
    dropped.write.parquet(f"{out}/dropped")
    path = store.publish_version(kept, f"{out}/accounts_copy")
    return spark.read.parquet(path)


def two_table_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new accounts_copy equal to accounts in the common columns.

    Stops when the accounts key is not unique and not null; writes the
    copy's repeated keys and the counts of inserted, updated, deleted and
    unchanged rows beside the new version.
    """
    src, tgt = _pair(spark, folder)
    K.require_key(src, KEY, "source")
    out = run_dir(spark, "two_table_sync")
    K.key_violations(tgt, KEY).write.parquet(f"{out}/copy_key_violations")
    new = S.sync_to_source(src, tgt, KEY, "synced_at", F.current_timestamp(), ACCOUNT_COMMON)
    new = new.select(*COPY_COLUMNS, "_op").cache()
    try:
        path = store.publish_version(new.drop("_op"), f"{out}/accounts_copy")
        deleted = tgt.select(*KEY).distinct().join(src.select(*KEY), KEY, "left_anti")
        counts = (new.groupBy(F.col("_op").alias("op")).agg(F.count(F.lit(1)).alias("rows"))
                  .unionByName(deleted.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("delete").alias("op"), "rows")))
        counts.write.parquet(f"{out}/counts")
    finally:
        new.unpersist()
    return spark.read.parquet(path)


def incremental_account_upsert(spark: SparkSession, folder: str, since: str = "2026-03-01 00:00:00") -> DataFrame:
    """Upsert accounts rows updated at or after ``since`` into the copy.

    Each changed row replaces all copy rows of its key; other copy rows stay.
    The new copy is published first, then the next ``since`` is recorded.
    """
    src, tgt = _pair(spark, folder)
    changed = src.filter(F.col("updated_at") >= F.to_timestamp(F.lit(since))).select(
        *KEY, *ACCOUNT_COMMON, F.current_timestamp().alias("synced_at"))
    kept = tgt.select(*COPY_COLUMNS).join(changed.select(*KEY), KEY, "left_anti")
    new = kept.unionByName(changed)
    out = run_dir(spark, "incremental_account_upsert")
    path = store.publish_version(new, f"{out}/accounts_copy")
    (src.agg(F.max("updated_at").alias("since"))
     .select(F.coalesce("since", F.to_timestamp(F.lit(since))).alias("since"))
     .write.parquet(f"{out}/since"))
    return spark.read.parquet(path)


def change_log_capture(spark: SparkSession, folder: str, actor: str = "sync",
                       logged_at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Cell-by-cell log of one synchronisation, appended to a log table."""
    src, tgt = _pair(spark, folder)
    rows = S.change_log(src, tgt, KEY, actor, F.to_timestamp(F.lit(logged_at)),
                        [F.col("updated_at")], ACCOUNT_COMMON)
    out = run_dir(spark, "change_log_capture")
    rows.write.mode("append").parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


def sync_table_set(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per op and schema differences for every pair of a table set."""
    src, tgt = _pair(spark, folder)
    defs = load(spark, folder, "object_definitions").distinct()
    pairs = {
        "accounts": (src, tgt, ["account_id"], ACCOUNT_COMMON, []),
        "definitions": (defs.filter(F.col("server") == "prod"), defs.filter(F.col("server") == "stage"),
                        ["db_name", "object_id"], ["definition"], ["server"]),
    }
    return sync_report(pairs)


DIFF_SUMMARY_SQL = """
WITH t AS (SELECT account_id, count(*) AS n FROM accounts_copy GROUP BY account_id),
j AS (
  SELECT CASE
    WHEN t.n > 1 THEN 'conflict'
    WHEN s.account_id IS NULL THEN 'delete'
    WHEN t.account_id IS NULL THEN 'insert'
    WHEN EXISTS (SELECT 1 FROM accounts_copy c WHERE c.account_id = s.account_id
       AND c.login IS NOT DISTINCT FROM s.login AND c.full_name IS NOT DISTINCT FROM s.full_name
       AND c.email IS NOT DISTINCT FROM s.email AND c.phone IS NOT DISTINCT FROM s.phone
       AND c.birth_date IS NOT DISTINCT FROM s.birth_date AND c.city IS NOT DISTINCT FROM s.city
       AND c.balance IS NOT DISTINCT FROM s.balance AND c.status IS NOT DISTINCT FROM s.status
       AND c.created_at IS NOT DISTINCT FROM s.created_at AND c.updated_at IS NOT DISTINCT FROM s.updated_at
       AND c.note IS NOT DISTINCT FROM s.note) THEN 'same'
    ELSE 'update' END AS op
  FROM accounts s FULL OUTER JOIN t ON s.account_id = t.account_id
)
SELECT o.op, CAST(count(j.op) AS BIGINT) AS rows
FROM (VALUES ('insert'), ('update'), ('delete'), ('same'), ('conflict')) o(op)
LEFT JOIN j ON j.op = o.op GROUP BY o.op
"""

KEY_VIOLATIONS_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN account_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM accounts_copy GROUP BY account_id
HAVING count(*) > 1 OR account_id IS NULL
"""

KEY_CANDIDATES_SQL = """
WITH sets AS (
  SELECT 'account_id' AS column_set, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT account_id FROM accounts_copy)) AS distinct_rows,
         count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM accounts_copy
  UNION ALL
  SELECT 'login', count(*), (SELECT count(*) FROM (SELECT DISTINCT login FROM accounts_copy)),
         count(*) FILTER (WHERE login IS NULL) FROM accounts_copy
  UNION ALL
  SELECT 'email', count(*), (SELECT count(*) FROM (SELECT DISTINCT email FROM accounts_copy)),
         count(*) FILTER (WHERE email IS NULL) FROM accounts_copy
  UNION ALL
  SELECT 'account_id,updated_at', count(*), (SELECT count(*) FROM (SELECT DISTINCT account_id, updated_at FROM accounts_copy)),
         count(*) FILTER (WHERE account_id IS NULL OR updated_at IS NULL) FROM accounts_copy
  UNION ALL
  SELECT 'login,email', count(*), (SELECT count(*) FROM (SELECT DISTINCT login, email FROM accounts_copy)),
         count(*) FILTER (WHERE login IS NULL OR email IS NULL) FROM accounts_copy
  UNION ALL
  SELECT 'full_name,birth_date', count(*), (SELECT count(*) FROM (SELECT DISTINCT full_name, birth_date FROM accounts_copy)),
         count(*) FILTER (WHERE full_name IS NULL OR birth_date IS NULL) FROM accounts_copy
)
SELECT column_set, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS duplicate_rows, CAST(null_rows AS BIGINT) AS null_rows,
       (rows = distinct_rows AND null_rows = 0) AS is_unique
FROM sets
"""

COPY_KEY_REPAIR_SQL = """
SELECT account_id, login, full_name, email, phone, birth_date, city, balance, status,
       created_at, updated_at, note, synced_at
FROM accounts_copy
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY updated_at DESC, synced_at DESC, balance DESC NULLS LAST) = 1
"""


def deploy_table_set(spark: SparkSession, folder: str) -> DataFrame:
    """Make accounts_copy equal to accounts, and stage's code objects equal to prod's.

    Columns that a target lacks are added. Both new versions are written
    before a marker beside them publishes them together, with the rows per
    kind of change and the added columns. Returns both new targets, one below
    the other.
    """
    objects = load(spark, folder, "object_definitions")
    on = lambda server: objects.where(F.col("server") == server)
    object_key = ["db_name", "object_id"]
    prod = K.latest_per_key(on("prod"), object_key, [F.col("modified_at"), F.col("def_id")]).drop("server", "def_id")
    pairs = {"accounts": (*_pair(spark, folder), KEY, ACCOUNT_COMMON, []),
             "definitions": (prod, on("stage").drop("server", "def_id"), object_key, ["definition", "modified_at"], [])}
    out = run_dir(spark, "deploy_table_set")
    paths = {name: store.publish_version(new, f"{out}/{name}") for name, new in sync_tables(pairs, "evolve").items()}
    added = [(name, c) for name, (source, target, *_) in pairs.items() for c in source.columns if c not in target.columns]
    spark.createDataFrame(added, "table_name string, column_name string").write.parquet(f"{out}/added_columns")
    sync_report(pairs).write.parquet(f"{out}/counts")
    spark.createDataFrame(list(paths.items()), "table_name string, path string").write.parquet(f"{out}/published")
    new = [spark.read.parquet(path).withColumn("table_name", F.lit(name)) for name, path in paths.items()]
    columns = ["table_name", "account_id", "login", "full_name", "email", "phone", "birth_date", "city", "balance", "status",
               "roles", "created_at", "updated_at", "note", "synced_at", "db_name", "object_id", "definition", "modified_at"]
    return new[0].unionByName(new[1], allowMissingColumns=True).select(*columns)
