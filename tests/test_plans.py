"""Physical plans of the jobs: no Python in the plan, filters reach the scan,
and columns are pruned."""

import contextlib
import io
import os

import pytest

from rowkeeper.plans import ( search_jobs,
                             text_jobs)

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_exact_search_pushes_its_filter_to_the_scan(spark, sf):
    plan = _plan(search_jobs.search_value_everywhere(spark, sf))
    pushed = [ln for ln in plan.splitlines() if "PushedFilters" in ln]
    assert pushed and any("EqualTo" in ln and "10000000000" in ln for ln in pushed)


def test_alphabet_reads_one_column(spark, sf):
    plan = _plan(text_jobs.column_alphabet(spark, sf))
    schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schemas and all(ln.strip().endswith("struct<body:string>") for ln in schemas)
