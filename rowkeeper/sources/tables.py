"""Reading the maintenance tables as batches and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNT_COLUMNS = [
    "account_id", "login", "full_name", "email", "phone", "birth_date", "city",
    "balance", "status", "roles", "created_at", "updated_at", "note",
]

TABLE_ACCESSES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("login", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rows_touched", T.LongType()),
    T.StructField("duration_ms", T.IntegerType()),
])

ROW_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("balance", T.DoubleType()),
])

# The tables of the maintenance domain, searched by the find-value jobs.
DOMAIN_TABLES = [
    "accounts", "accounts_copy", "row_changes", "context_policy",
    "table_accesses", "object_definitions", "numeral_rows", "tickets",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream with a declared schema.

    The pattern matches the table's file or folder inside ``folder``, so a
    table delivered as one file and a folder that keeps receiving files are
    both read; new files are picked up batch by batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{table_path(folder, name)}*")
