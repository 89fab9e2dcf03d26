"""Jobs that find the keys and references of tables that declare none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.operators import relations as R
from rowkeeper.plans.common import load
from rowkeeper.sources.tables import DOMAIN_TABLES

KEYLESS = ["accounts_copy", "row_changes", "table_accesses", "object_definitions", "lock_snapshots"]
USAGE_TABLES = ["grants", "lock_snapshots", "access_filters", "index_definitions", "stage_refactored"]


def minimal_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every smallest set of columns that tells all rows of a table apart, for the tables without a declared key."""
    found = [(name, ",".join(k), len(k)) for name in KEYLESS for k in R.minimal_keys(load(spark, folder, name))]
    return spark.createDataFrame(found, "table_name string, column_set string, column_count int")


def column_references(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns refer to a column of another table, and how many of their rows point nowhere."""
    return R.column_references({name: load(spark, folder, name) for name in DOMAIN_TABLES + USAGE_TABLES})
