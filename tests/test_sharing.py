"""Jobs that deploy, clean and mask whole tables, against the tables they read."""

import os
import re

import pytest

from rowkeeper.plans import sync_jobs, text_jobs
from rowkeeper.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_cleaned_text_has_no_stray_space(spark, folder):
    before = {r["account_id"]: r for r in read_table(spark, folder, "accounts").collect()}
    after = text_jobs.text_cleanup(spark, folder).collect()
    assert len(after) == len(before)
    for row in after:
        old, changed = before[row["account_id"]], 0
        for c in ("login", "full_name", "email", "phone", "city", "status", "note"):
            want = old[c]
            if want is not None:
                want = re.sub("[ \\t\\r\\n\u00a0]+", " ", want.replace("\u200b", "")).strip(" ")
            assert row[c] == want
            changed += want != old[c]
        assert row["changed_cells"] == changed and row["roles"] == old["roles"]


def test_masked_copy_follows_its_rules(spark, folder):
    copy = read_table(spark, folder, "accounts_copy")
    got = text_jobs.mask_by_rules(spark, folder)
    assert got.schema.names == copy.schema.names and got.count() == copy.count()
    rows = {(r["account_id"], r["updated_at"], r["city"]): r for r in copy.collect()}
    for row in got.collect():
        old = rows[row["account_id"], row["updated_at"], row["city"]]
        assert row["note"] is None and (row["login"] is None) == (old["login"] is None)
        if old["phone"] is not None and row["phone"] is not None and len(old["phone"]) == len(row["phone"]) > 4:
            assert row["phone"][2:-2] == "*" * (len(row["phone"]) - 4)
        if row["birth_date"]:
            assert (row["birth_date"].month, row["birth_date"].day) == (1, 1)
        if row["full_name"]:
            assert not re.search("[0-9]", row["full_name"]) and set(filter(str.isalpha, row["full_name"])) <= {"x", "X", "n"}
    with pytest.raises(ValueError):
        text_jobs.mask_by_rules(spark, folder, rules={"login": "unknown"})


def test_deployed_tables_equal_their_sources(spark, folder):
    new = sync_jobs.deploy_table_set(spark, folder)
    accounts = read_table(spark, folder, "accounts")
    got = new.where("table_name = 'accounts'").select(*accounts.columns)
    assert got.count() == accounts.count() and got.exceptAll(accounts).isEmpty()
    objects = read_table(spark, folder, "object_definitions").where("server = 'prod'").collect()
    latest = {}
    for r in sorted(objects, key=lambda r: (r["modified_at"], r["def_id"])):
        latest[r["db_name"], r["object_id"]] = r["definition"]
    rows = new.where("table_name = 'definitions'").collect()
    assert len(rows) == len(latest)
    assert all(latest[r["db_name"], r["object_id"]] == r["definition"] for r in rows)
