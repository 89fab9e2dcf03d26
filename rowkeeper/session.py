"""Session settings and scratch space shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days, hours and timestamp text are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, from the session.

    Jobs write their outputs, stream checkpoints and lineage cuts below it.
    It is read from the context's checkpoint folder or the setting
    ``spark.checkpoint.dir``. Only a local session (master ``local``) with
    neither gets a private folder of its own; a cluster session without one
    stops, as a folder on one machine would not be seen by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
            current = tempfile.mkdtemp(prefix="rowkeeper-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/rowkeeper/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so iterations stay short."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def smaller_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Keep the tasks of jobs run inside small, whatever the tables' size.

    Files are read in smaller parts. What is shuffled is dealt over
    ``partitions`` or more, which Spark joins again only up to a small size.
    The session's own settings count afterwards.
    """
    shuffled = "spark.sql.shuffle.partitions"
    inside = {
        shuffled: str(max(int(spark.conf.get(shuffled)), partitions)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    own = {setting: spark.conf.get(setting) for setting in inside}
    try:
        for setting, value in inside.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in own.items():
            spark.conf.set(setting, value)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count is one cheap job over a small table; a larger table is
    returned as it is and joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Session setting that holds the salt of masked keys. Set a secret salt of
# your own on every production session; the default only makes runs without
# one reproducible.
SALT_SETTING = "rowkeeper.mask.salt"
DEFAULT_SALT = "k9"


def mask_salt(spark: SparkSession) -> str:
    """The salt for hashed keys, from the session setting ``rowkeeper.mask.salt``."""
    return spark.conf.get(SALT_SETTING, DEFAULT_SALT)


def text_partitions(spark: SparkSession) -> int:
    """Partitions for regular-expression work over long texts: one or more
    per core of the cluster, as that work is bound by CPU, not by bytes."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
