"""Micro-batch plumbing for exactly-once streams over file sources.

Every batch writes only below ``.../batch=<id>`` folders (alone or inside a
day partition), with dynamic partition overwrite: a batch that is replayed
after a crash replaces its own output and nothing else, and the stream's
checkpoint then records it as done. Stores are partitioned by day, so the
look-ups a batch makes into earlier batches read only the days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.sources import store


def run_until_done(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()


def write_days(df: DataFrame, root: str, batch_id: int, day_col: str = "day") -> None:
    """Append one batch's rows to a store partitioned by (day, batch).

    Rows are range-partitioned by day first (ties split by a hash of the
    whole row, so a busy day still spreads over many tasks), so each task
    writes one or two day folders instead of every task writing a small file
    into every day.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (df.repartitionByRange(F.col(day_col), spread)
     .withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col, "batch").parquet(root))


def batch_days(df: DataFrame, day_col: str = "day") -> list[dt.date]:
    """The distinct days of one micro-batch (a handful)."""
    return [r[0] for r in df.select(day_col).distinct().collect() if r[0] is not None]


def read_days(spark: SparkSession, root: str, days: list[dt.date], before_batch: int | None = None,
              day_col: str = "day") -> DataFrame | None:
    """Rows of a (day, batch) store for ``days``, from batches before ``before_batch``."""
    if not days or not store.exists(spark, root):
        return None
    df = spark.read.parquet(root)
    df = df.filter(F.col(day_col).isin(days))
    if before_batch is not None:
        df = df.filter(F.col("batch") < before_batch)
    return df


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    return spark.read.parquet(root) if store.exists(spark, root) else None


def latest_snapshot(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
