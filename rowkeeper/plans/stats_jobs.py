"""Profiles and distributions of the access log and the accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions.patterns import STRAY_SPACE_CLASS, UNUSUAL_SPACE_CLASS
from rowkeeper.operators import stats as ST
from rowkeeper.plans.common import load
from rowkeeper.session import run_dir


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, nulls, exact distinct values, smallest and largest value of every
    column of the access log."""
    return ST.profile_columns(load(spark, folder, "table_accesses"))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As profile_columns with sketch-based distinct counts (1% standard error)."""
    return ST.profile_columns(load(spark, folder, "table_accesses"), approx=True)


def value_histogram_width(spark: SparkSession, folder: str) -> DataFrame:
    """Access durations in 20 buckets of equal width."""
    return ST.histogram_width(load(spark, folder, "table_accesses"), "duration_ms", 20)


def value_histogram_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Access durations in 10 buckets of about equal numbers of rows."""
    return ST.histogram_depth(load(spark, folder, "table_accesses"), "duration_ms", 10)


def value_frequency_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent (table_name, action) pairs and their share of all rows."""
    return ST.top_frequencies(load(spark, folder, "table_accesses"), ["table_name", "action"], 20)


def table_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every accounts column with a key flag, written as a table."""
    rep = ST.profile_columns(load(spark, folder, "accounts"), micros=False, key_flag=True)
    path = f"{run_dir(spark, 'table_statistics_report')}/report"
    rep.write.parquet(path)
    return spark.read.parquet(path)


def whitespace_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column of accounts, values with stray white space."""
    return ST.whitespace_report(load(spark, folder, "accounts"), STRAY_SPACE_CLASS, UNUSUAL_SPACE_CLASS)


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per domain table: rows, columns, and the single columns that can serve
    as its key (no null, no value twice), to see which tables have a key and
    which need one.

    One cheap aggregate per table counts rows and non-null values per column;
    only the columns without nulls are then counted exactly for distinct
    values, in one more aggregate. Only a handful of numbers per table
    reach the driver.
    """
    from rowkeeper.sources.tables import DOMAIN_TABLES
    out = []
    for name in DOMAIN_TABLES:
        df = load(spark, folder, name)
        plain = [f.name for f in df.schema if f.dataType.typeName() not in ("array", "map", "struct")]
        filled = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in plain]).collect()[0]
        n = filled["_rows"]
        cand = [c for c in plain if filled[c] == n]
        keys = []
        if cand and n:
            exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cand]).collect()[0]
            keys = [c for c in cand if exact[c] == n]
        out.append((name, int(n), len(df.columns), ",".join(keys)))
    return spark.createDataFrame(out, "table_name string, rows bigint, columns int, key_columns string")


def _ts_text(c: str) -> str:
    return (f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN epoch_us({c}) % 1000000 = 0 THEN '' ELSE "
            f"'.' || rtrim(lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0'), '0') END")


def _profile_sql(cols: list[tuple[str, str, str]]) -> str:
    parts = []
    for name, dtype, kind in cols:
        if kind == "ts":
            lo, hi = _ts_text(f"min({name})"), _ts_text(f"max({name})")
        elif kind == "str":
            lo, hi = f'min({name} COLLATE "C")', f'max({name} COLLATE "C")'
        else:
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({name}) AS BIGINT) AS nulls, CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values, "
            f"{lo} AS min_value, {hi} AS max_value FROM table_accesses")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql([
    ("event_id", "bigint", "int"), ("ts", "timestamp", "ts"), ("received_at", "timestamp", "ts"),
    ("login", "string", "str"), ("host", "string", "str"), ("app_name", "string", "str"),
    ("table_name", "string", "str"), ("action", "string", "str"), ("rows_touched", "bigint", "int"),
    ("duration_ms", "int", "int"),
])

VALUE_HISTOGRAM_WIDTH_SQL = """
WITH s AS (SELECT min(duration_ms)::DOUBLE AS lo0, max(duration_ms)::DOUBLE AS hi0 FROM table_accesses),
b AS (SELECT least(floor((duration_ms - lo0) / ((hi0 - lo0) / 20)) + 1, 20)::INT AS bucket, duration_ms
      FROM table_accesses, s WHERE duration_ms IS NOT NULL),
g AS (SELECT range::INT AS bucket FROM range(1, 21))
SELECT g.bucket, lo0 + (g.bucket - 1) * (hi0 - lo0) / 20 AS lo, lo0 + g.bucket * (hi0 - lo0) / 20 AS hi,
       CAST(count(b.duration_ms) AS BIGINT) AS rows, CAST(count(DISTINCT b.duration_ms) AS BIGINT) AS distinct_values
FROM g CROSS JOIN s LEFT JOIN b ON b.bucket = g.bucket
GROUP BY g.bucket, lo0, hi0
"""

VALUE_FREQUENCY_TOP_SQL = """
WITH c AS (SELECT table_name, action, count(*) AS rows FROM table_accesses GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, table_name COLLATE "C", action COLLATE "C") AS INT) AS rank,
       table_name, action, CAST(rows AS BIGINT) AS rows, rows / (SELECT count(*) FROM table_accesses) AS share
FROM c ORDER BY rows DESC, table_name COLLATE "C", action COLLATE "C" LIMIT 20
"""

WHITESPACE_ANOMALIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS filled_values,
  CAST(count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\r\\n\\x{{00A0}}\\x{{200B}}]|[ \\t\\r\\n\\x{{00A0}}\\x{{200B}}]$')) AS BIGINT) AS edge,
  CAST(count(*) FILTER (WHERE regexp_matches({c}, '[ \\t\\r\\n\\x{{00A0}}\\x{{200B}}]{{2}}')) AS BIGINT) AS doubled,
  CAST(count(*) FILTER (WHERE regexp_matches({c}, '[\\t\\r\\n\\x{{00A0}}\\x{{200B}}]')) AS BIGINT) AS unusual
FROM accounts""" for c in ["login", "full_name", "email", "phone", "city", "status", "note"])
