"""Helpers shared by the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.session import use_utc
from rowkeeper.sources.tables import read_table

# Columns that accounts and accounts_copy share besides the key.
ACCOUNT_COMMON = ["login", "full_name", "email", "phone", "birth_date", "city", "balance", "status",
                  "created_at", "updated_at", "note"]

COPY_COLUMNS = ["account_id", *ACCOUNT_COMMON, "synced_at"]


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)
