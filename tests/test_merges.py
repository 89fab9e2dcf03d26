"""Merged accounts and renamed code objects."""

import os

import pytest
from rowkeeper.plans import definition_jobs, merge_jobs
from tests.conftest import canon, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_accounts_equal_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = merge_jobs.account_merge_apply(spark, folder)
    assert canon(tuple(r) for r in got.collect()) == canon(duck_for(folder).sql(merge_jobs.ACCOUNT_MERGE_APPLY_SQL).fetchall())


def test_renames_are_found_between_servers(spark, sf):
    got = definition_jobs.definition_rename_detection(spark, sf).collect()
    assert got and len({r[:3] for r in got}) == len({(r[0], *r[3:]) for r in got}) == len(got)
    assert all(r["prod_schema"] + "." + r["prod_name"] != r["stage_schema"] + "." + r["stage_name"] for r in got)
