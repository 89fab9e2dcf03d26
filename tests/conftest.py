import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["accounts", "accounts_copy", "row_changes", "context_policy", "table_accesses",
          "object_definitions", "numeral_rows", "tickets",
          "grants", "lock_snapshots", "access_filters", "index_definitions"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rowkeeper-test-")
    s = (SparkSession.builder.master("local[4]").appName("rowkeeper-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _val(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return str(sorted(map(str, v)))
    return str(v)


def canon(rows):
    """Rows as sorted tuples of text, so that order and engine types don't matter."""
    return sorted(tuple(_val(v) for v in r) for r in rows)
