"""The change feed as a stream: assessed against the policy, quarantined,
counted, applied to the copy and audited, each micro-batch exactly once.

Changes of one account are expected in sequence order across micro-batches
(as the feed delivers them); inside a micro-batch any order is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.functions.values import value_text
from rowkeeper.operators import changes as C
from rowkeeper.operators.keys import positions_in_key
from rowkeeper.sources import store
from rowkeeper.sources.tables import ROW_CHANGES, stream_table
from rowkeeper.streaming.microbatch import batch_days, latest_snapshot, read_days, read_store, run_until_done, write_days

VALUES = ["email", "phone", "status", "balance"]
ORDER = ["seq", "change_id"]
FEED_COLUMNS = [f.name for f in ROW_CHANGES]


def _version_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    best = None
    for name in store.list_names(spark, root):
        if name.startswith("v") and name[1:].isdigit() and int(name[1:]) < batch_id \
                and store.exists(spark, f"{root}/{name}/_SUCCESS"):
            best = f"{root}/{name}"
    return best


def _audit(batch_acc: DataFrame, prior: DataFrame) -> DataFrame:
    """Cells the accepted changes of one batch alter, from the state before each change.

    The state before a change is the state after the previous change of its
    account in this batch (found by an equi-join on the account and its
    position, so a busy account is not sorted in one task), or, for the
    account's first change, ``prior``.
    """
    e = positions_in_key(batch_acc, ["account_id"], ORDER, "_k").join(prior, "account_id", "left")
    after_present = F.col("op") != "delete"
    e = e.withColumn("_ap", after_present)
    for c in VALUES:
        e = e.withColumn(f"_a_{c}", F.when(after_present, F.col(c)))
    prev = e.select(F.col("account_id").alias("_lk"), (F.col("_k") + 1).alias("_lpos"), F.col("_ap").alias("_lap"),
                    *[F.col(f"_a_{c}").alias(f"_la_{c}") for c in VALUES])
    e = e.join(prev, (F.col("account_id") == F.col("_lk")) & (F.col("_k") == F.col("_lpos")), "left")
    first = F.col("_k") == 0
    e = e.withColumn("_bp", F.when(first, F.coalesce(F.col("_pp"), F.lit(False))).otherwise(F.col("_lap")))
    for c in VALUES:
        e = e.withColumn(f"_b_{c}", F.when(first, F.when(F.col("_pp"), F.col(f"_p_{c}"))).otherwise(
            F.col(f"_la_{c}")))
    types = {"email": T.StringType(), "phone": T.StringType(), "status": T.StringType(), "balance": T.DoubleType()}
    cells = []
    for c in VALUES:
        b, a = F.col(f"_b_{c}"), F.col(f"_a_{c}")
        keep = F.when(~F.col("_bp") & ~F.col("_ap"), F.lit(False)).otherwise(~b.eqNullSafe(a))
        cells.append(F.when(keep, F.struct(F.lit(c).alias("column_name"),
                                           value_text(b, types[c]).alias("old_value"),
                                           value_text(a, types[c]).alias("new_value"))))
    return e.select("change_id", "account_id", "op", "context", "changed_at",
                    F.inline(F.filter(F.array(*cells), lambda x: x.isNotNull()))).select(
        "change_id", "account_id", "op", "context", "column_name", "old_value", "new_value", "changed_at")


def change_feed_batch(out: str, policy: DataFrame, start: DataFrame, apply: bool = False, audit: bool = False,
                      volume: bool = False):
    """The foreachBatch function of the change feed.

    Always: new distinct changes are assessed and stored (``changes``), and the
    rejected ones appended to ``quarantine``. With ``volume``, the counts of
    the days the batch touched are recomputed (``volume``). With ``apply`` the
    per-account summary (``summary/v<batch>``) and the whole new copy
    (``copy/v<batch>``) are published; with ``audit`` the altered cells are
    appended to ``audit``, and each account's last change by arrival is kept (``arrived/v<batch>``).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.distinct().withColumn("day", F.to_date("changed_at")).persist()
        try:
            days = batch_days(b)
            prior = read_days(spark, f"{out}/changes", days, before_batch=batch_id)
            new = b if prior is None else b.join(prior.select("day", "change_id"), ["day", "change_id"], "left_anti")
            assessed = C.guard_changes(new, policy).persist()
            write_days(assessed, f"{out}/changes", batch_id)
            write_days(assessed.filter(~F.col("accepted")).select(*FEED_COLUMNS, "reason", "day"),
                       f"{out}/quarantine", batch_id)
            if volume and days:
                seen = read_days(spark, f"{out}/changes", days)
                counts = seen.groupBy("day", "context", "op").agg(
                    F.count_distinct("change_id").alias("changes"), F.count_distinct("account_id").alias("accounts"))
                write_days(counts, f"{out}/volume", batch_id)
            acc = assessed.filter("accepted").select(*FEED_COLUMNS)
            if audit:
                # changes count in order of arrival here: a batch's last change stands, whatever came before
                seen_path = _version_before(spark, f"{out}/arrived", batch_id)
                prev = spark.read.parquet(seen_path) if seen_path else None
                if prev is not None:
                    pstate = prev.select("account_id", (F.col("last.op") != "delete").alias("_pp"),
                                         *[F.col(f"last.{c}").alias(f"_p_{c}") for c in VALUES])
                    srows = start.join(prev.select("account_id"), "account_id", "left_anti")
                else:
                    pstate = None
                    srows = start
                sstate = srows.select("account_id", F.lit(True).alias("_pp"),
                                      *[F.col(c).alias(f"_p_{c}") for c in VALUES])
                prior_state = sstate if pstate is None else pstate.unionByName(sstate)
                prior_state = prior_state.join(acc.select("account_id").distinct(), "account_id", "left_semi")
                write_days(_audit(acc, prior_state).withColumn("day", F.to_date("changed_at")), f"{out}/audit",
                           batch_id)
                arrived = C.summarize_feed(acc, "account_id", ORDER, VALUES, "changed_at")
                if prev is not None:
                    arrived = arrived.unionByName(prev.join(acc, "account_id", "left_anti"))
                arrived.write.mode("overwrite").parquet(f"{out}/arrived/v{batch_id:012d}")
            if apply:
                prev_path = _version_before(spark, f"{out}/summary", batch_id)
                prev = spark.read.parquet(prev_path) if prev_path else None
                summ = C.summarize_feed(acc, "account_id", ORDER, VALUES, "changed_at")
                merged = summ if prev is None else C.merge_summaries(prev, summ, "account_id", ORDER)
                merged.write.mode("overwrite").parquet(f"{out}/summary/v{batch_id:012d}")
                merged = spark.read.parquet(f"{out}/summary/v{batch_id:012d}")
                copy = C.apply_summary(start, merged, "account_id", VALUES, "updated_at", "changed_at", [],
                                       "synced_at")
                copy.write.mode("overwrite").parquet(f"{out}/copy/v{batch_id:012d}")
            assessed.unpersist()
        finally:
            b.unpersist()
    return process


def run_change_feed(spark: SparkSession, folder: str, out: str, policy: DataFrame, start: DataFrame,
                    files_per_trigger: int | None = None, **outputs) -> None:
    """Read row_changes from ``folder`` as a stream and keep the outputs in ``out``."""
    src = stream_table(spark, folder, "row_changes", ROW_CHANGES, files_per_trigger)
    policy = policy.persist()
    run_until_done(src, change_feed_batch(out, policy, start, **outputs), f"{out}/_checkpoint")
    policy.unpersist()


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    q = read_store(spark, f"{out}/quarantine")
    if q is None:
        return spark.createDataFrame([], ROW_CHANGES).withColumn("reason", F.lit(None).cast("string"))
    return q.select(*FEED_COLUMNS, "reason")


def read_volume(spark: SparkSession, out: str) -> DataFrame:
    v = read_store(spark, f"{out}/volume")
    if v is None:
        return spark.createDataFrame([], "day date, context string, op string, changes bigint, accounts bigint")
    return latest_snapshot(v, ["day", "context", "op"]).select("day", "context", "op", "changes", "accounts")


def read_copy(spark: SparkSession, out: str) -> DataFrame | None:
    path = store.current_version(spark, f"{out}/copy")
    return spark.read.parquet(path) if path else None


def read_audit(spark: SparkSession, out: str) -> DataFrame:
    a = read_store(spark, f"{out}/audit")
    if a is None:
        return spark.createDataFrame([], "change_id bigint, account_id bigint, op string, context string, "
                                         "column_name string, old_value string, new_value string, changed_at timestamp")
    return a.drop("day", "batch")
