"""Searching every column of every maintenance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.operators import search as SR
from rowkeeper.plans.common import load
from rowkeeper.session import run_dir
from rowkeeper.sources.tables import DOMAIN_TABLES


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: load(spark, folder, t) for t in DOMAIN_TABLES}


def search_value_everywhere(spark: SparkSession, folder: str, needle: str = "10000000000") -> DataFrame:
    """Every cell equal to ``needle`` in every domain table; skipped list
    columns are named in the job's report."""
    hits, skipped = SR.find_value(_tables(spark, folder), needle)
    spark.createDataFrame(skipped, "table_name string, column_name string").write.parquet(
        f"{run_dir(spark, 'search_value_everywhere')}/skipped_columns")
    return hits


def find_value_contains(spark: SparkSession, folder: str, needle: str = "ledger") -> DataFrame:
    """Every text cell containing ``needle``, case ignored."""
    return SR.find_contains(_tables(spark, folder), needle)


def find_value_regex(spark: SparkSession, folder: str, pattern: str = "[0-9]{3}-[0-9]{3}-[0-9]{4}") -> DataFrame:
    """Every text cell matching ``pattern``, with the leftmost match."""
    return SR.find_regex(_tables(spark, folder), pattern)


def find_value_counts(spark: SparkSession, folder: str, needle: str = "ledger") -> DataFrame:
    """Cells containing ``needle`` per table and column."""
    return SR.count_contains(_tables(spark, folder), needle)


# Column types of the domain tables, for the SQL statements below.
_COLUMNS = {
    "accounts": [("account_id", "int"), ("login", "str"), ("full_name", "str"), ("email", "str"), ("phone", "str"),
                 ("birth_date", "date"), ("city", "str"), ("balance", "dbl"), ("status", "str"), ("roles", "list"),
                 ("created_at", "ts"), ("updated_at", "ts"), ("note", "str")],
    "accounts_copy": [("account_id", "int"), ("login", "str"), ("full_name", "str"), ("email", "str"),
                      ("phone", "str"), ("birth_date", "date"), ("city", "str"), ("balance", "dbl"),
                      ("status", "str"), ("created_at", "ts"), ("updated_at", "ts"), ("note", "str"),
                      ("synced_at", "ts")],
    "row_changes": [("change_id", "int"), ("account_id", "int"), ("op", "str"), ("context", "str"), ("seq", "int"),
                    ("changed_at", "ts"), ("email", "str"), ("phone", "str"), ("status", "str"), ("balance", "dbl")],
    "context_policy": [("context", "str"), ("op", "str"), ("note", "str")],
    "table_accesses": [("event_id", "int"), ("ts", "ts"), ("received_at", "ts"), ("login", "str"), ("host", "str"),
                       ("app_name", "str"), ("table_name", "str"), ("action", "str"), ("rows_touched", "int"),
                       ("duration_ms", "int32")],
    "object_definitions": [("def_id", "int"), ("server", "str"), ("db_name", "str"), ("object_id", "int"),
                           ("definition", "str"), ("modified_at", "ts")],
    "numeral_rows": [("entry_id", "int"), ("ledger", "str"), ("base", "int32"), ("numeral", "str"),
                     ("entered_at", "ts")],
    "tickets": [("ticket_id", "int"), ("account_id", "int"), ("opened_at", "ts"), ("channel", "str"),
                ("subject", "str"), ("body", "str")],
}


def _search_sql() -> str:
    parts = []
    for t, cols in _COLUMNS.items():
        key = cols[0][0]
        for c, k in cols:
            if k == "str":
                cond, val = f"{c} = '10000000000'", c
            elif k == "int":
                cond, val = f"{c} = 10000000000", f"CAST({c} AS VARCHAR)"
            elif k == "dbl":
                cond, val = f"{c} = 10000000000.0", f"CAST({c} AS VARCHAR)"
            else:
                continue
            parts.append(f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{c}' AS column_name, "
                         f"{val} AS value FROM {t} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


def _contains_sql(counts: bool) -> str:
    parts = []
    for t, cols in _COLUMNS.items():
        key = cols[0][0]
        for c, k in cols:
            if k != "str":
                continue
            if counts:
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS cells "
                             f"FROM {t} WHERE contains(lower({c}), 'ledger') HAVING count(*) > 0")
            else:
                parts.append(f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{c}' AS column_name, "
                             f"CAST((length(lower({c})) - length(replace(lower({c}), 'ledger', ''))) / 6 AS INT) AS hits "
                             f"FROM {t} WHERE contains(lower({c}), 'ledger')")
    return "\nUNION ALL\n".join(parts)


def _regex_sql() -> str:
    pat = "[0-9]{3}-[0-9]{3}-[0-9]{4}"
    parts = []
    for t, cols in _COLUMNS.items():
        key = cols[0][0]
        for c, k in cols:
            if k == "str":
                parts.append(f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{c}' AS column_name, "
                             f"regexp_extract({c}, '{pat}') AS first_match FROM {t} WHERE regexp_matches({c}, '{pat}')")
    return "\nUNION ALL\n".join(parts)


SEARCH_VALUE_EVERYWHERE_SQL = _search_sql()
FIND_VALUE_CONTAINS_SQL = _contains_sql(False)
FIND_VALUE_COUNTS_SQL = _contains_sql(True)
FIND_VALUE_REGEX_SQL = _regex_sql()
