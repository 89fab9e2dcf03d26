"""Files written by the jobs: published versions and per-batch folders.

A version is a complete Parquet folder ``v000001``, ``v000002`` ...; Spark's
commit protocol moves its files in place and writes ``_SUCCESS`` only at the
end, so a reader that takes the newest folder with ``_SUCCESS`` never sees a
half-written version, and a new version is never written over the one being
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version below ``root``, or None."""
    for name in reversed(list_names(spark, root)):
        if name.startswith("v") and exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version below ``root`` and return its path."""
    spark = df.sparkSession
    taken = [n for n in list_names(spark, root) if n.startswith("v") and n[1:].isdigit()]
    nxt = max((int(n[1:]) for n in taken), default=0) + 1
    path = f"{root}/v{nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``.

    A replayed batch overwrites its own folder only, so a batch that is run
    again after a crash is not counted twice.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch folders below ``root`` as one table, with ``batch``."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema).selectExpr("*", "CAST(NULL AS BIGINT) AS batch").limit(0)
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch=*")
