"""Merging the accounts of one person, with everything that points to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.keys import latest_per_key
from rowkeeper.operators.people import email_groups
from rowkeeper.plans.common import COPY_COLUMNS, load
from rowkeeper.plans.sync_jobs import COPY_KEY_REPAIR_SQL
from rowkeeper.plans.text_jobs import EMAIL_CLEANUP_SQL
from rowkeeper.session import run_dir
from rowkeeper.sources import store


def _repoint(rows: DataFrame, keepers: DataFrame) -> DataFrame:
    """``rows`` with each account replaced by the one kept; rows without an account stay out of the join."""
    moved = rows.where("account_id IS NOT NULL").join(keepers, "account_id", "left") \
        .withColumn("account_id", F.coalesce("keeper_id", "account_id")).select(*rows.columns)
    return moved.union(rows.where("account_id IS NULL"))


def account_merge_apply(spark: SparkSession, folder: str) -> DataFrame:
    """accounts_copy with one row per person, and how many rows, tickets and changes that row now stands for.

    The kept account's own row stays, or the earliest created one if the copy
    lacks it. Tickets and changes are written with the kept accounts' ids
    before the merged copy is published.
    """
    keepers = email_groups(load(spark, folder, "accounts")).select("account_id", "keeper_id")
    out = run_dir(spark, "account_merge_apply")
    for name in ("tickets", "row_changes"):
        _repoint(load(spark, folder, name), keepers).write.parquet(f"{out}/{name}")
    per_account = lambda name, n: spark.read.parquet(f"{out}/{name}").where("account_id IS NOT NULL") \
        .groupBy("account_id").agg(n.alias(name))

    copy = latest_per_key(load(spark, folder, "accounts_copy").select(*COPY_COLUMNS), ["account_id"],
                          [F.col("updated_at"), F.col("synced_at"), F.col("balance")])
    keeper = F.coalesce("keeper_id", "account_id")
    rest = [c for c in COPY_COLUMNS if c != "account_id"]
    merged = copy.join(keepers, "account_id", "left").groupBy(keeper.alias("keeper")).agg(
        F.min_by(F.struct(*rest), F.struct(keeper != F.col("account_id"), "created_at", "account_id")).alias("row"),
        F.count("*").alias("merged_rows")).select(F.col("keeper").alias("account_id"), "row.*", "merged_rows")
    merged = merged.join(per_account("tickets", F.count("*")), "account_id", "left") \
        .join(per_account("row_changes", F.count_distinct("change_id")), "account_id", "left") \
        .select(*COPY_COLUMNS, "merged_rows", F.coalesce("tickets", F.lit(0)).alias("tickets"),
                F.coalesce("row_changes", F.lit(0)).alias("changes"))
    return spark.read.parquet(store.publish_version(merged, f"{out}/accounts_copy"))


ACCOUNT_MERGE_APPLY_SQL = f"""
WITH g AS (SELECT account_id AS id, keeper_id FROM ({EMAIL_CLEANUP_SQL})),
c AS ({COPY_KEY_REPAIR_SQL}),
m AS (SELECT c.*, coalesce(keeper_id, account_id) AS keeper FROM c LEFT JOIN g ON id = account_id),
t AS (SELECT coalesce(keeper_id, account_id) AS k, count(*) AS n FROM tickets LEFT JOIN g ON id = account_id GROUP BY 1),
r AS (SELECT coalesce(keeper_id, account_id) AS k, count(DISTINCT change_id) AS n
      FROM row_changes LEFT JOIN g ON id = account_id GROUP BY 1)
SELECT keeper AS account_id, login, full_name, email, phone, birth_date, city, balance, status, created_at, updated_at, note,
       synced_at, CAST(count(*) OVER (PARTITION BY keeper) AS BIGINT) AS merged_rows,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tickets, CAST(coalesce(r.n, 0) AS BIGINT) AS changes
FROM m LEFT JOIN t ON t.k = keeper LEFT JOIN r ON r.k = keeper
QUALIFY row_number() OVER (PARTITION BY keeper ORDER BY account_id <> keeper, created_at, account_id) = 1
"""
