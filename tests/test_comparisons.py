"""As-of joins, digests of key ranges and line differences against plain versions."""

import os
import random

import pytest
from pyspark.sql import functions as F

from rowkeeper.operators.asof import join_as_of
from rowkeeper.operators.digests import diff_by_digests
from rowkeeper.operators.line_diff import line_edits, split_lines
from rowkeeper.operators.similar import one_edit_pairs
from rowkeeper.operators.sync import diff_tables
from rowkeeper.plans import definition_jobs, sync_jobs
from tests.conftest import canon


def test_every_event_finds_its_version(spark):
    rng = random.Random(9)
    key = lambda: rng.choice(["busy"] * 8 + ["a", "b", None])
    versions = [(key(), rng.randint(0, 500), i % 40, i) for i in range(2_000)]
    events = [(i, key(), rng.choice([None, *range(-5, 505)])) for i in range(2_000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the busy key crosses tasks
    try:
        got = join_as_of(spark.createDataFrame(events, "id int, k string, at int"),
                         spark.createDataFrame(versions, "k string, since int, rank int, value int"), ["k"], "at", "since", ["rank"], ["value"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(events)
    for r in got:
        fit = [(rank, v) for k, since, rank, v in versions if r.k is not None and k == r.k and r["at"] is not None and since <= r["at"]]
        assert (r.version and tuple(r.version)) == max(fit, default=None)


def test_digests_find_what_a_full_comparison_finds(spark):
    rows = [(i, f"v{i % 7}", None if i % 5 else 0.5) for i in range(-50, 3_000)]
    source = spark.createDataFrame(rows, "id long, a string, b double")
    changed = {3: [], 40: [(40, None, 0.5)], 1_234: [(1_234, "x", None)], 2_000: [(2_000, "v5", 0.5)] * 2}
    other = [r for old in rows for r in changed.get(old[0], [old])] + [(9_999, "new", -0.0)]
    target = spark.createDataFrame(other, "id long, a string, b double").repartition(5)
    got = diff_by_digests(source, target, "id", widths=(1_000, 10))
    assert canon(map(tuple, got.collect())) == canon(map(tuple, diff_tables(source, target, ["id"]).collect()))
    assert got.count() == 5
    assert diff_by_digests(source, source.orderBy(F.desc("a")), "id").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_check_agrees_with_the_change_set(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = sync_jobs.copy_digest_check(spark, folder).collect()
    want = {}
    for r in sync_jobs.diff_tables(spark, folder).select("account_id").collect():
        want[r[0] // 10 * 10] = want.get(r[0] // 10 * 10, 0) + 1
    assert {r.range_start: r.differing_keys for r in rows if r.differing_keys} == want
    assert all(r.is_equal == (r.source_digest == r.copy_digest) == (r.differing_keys == 0) for r in rows)
    assert sum(r.source_rows for r in rows) == spark.read.parquet(f"{folder}/accounts.parquet").count()
    assert sum(r.copy_rows for r in rows) == spark.read.parquet(f"{folder}/accounts_copy.parquet").count()


def plain_edits(old, new):
    common = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i in reversed(range(len(old))):
        for j in reversed(range(len(new))):
            common[i][j] = common[i + 1][j + 1] + 1 if old[i] == new[j] else max(common[i + 1][j], common[i][j + 1])
    i = j = 0
    out = []
    while i < len(old) or j < len(new):
        if i < len(old) and j < len(new) and old[i] == new[j]:
            i, j = i + 1, j + 1
        elif i < len(old) and (j == len(new) or common[i + 1][j] == common[i][j]):
            out.append(("removed", i + 1, old[i]))
            i += 1
        else:
            out.append(("added", j + 1, new[j]))
            j += 1
    return out


def test_line_edits_are_the_shortest_and_first():
    rng = random.Random(10)
    for _ in range(20_000):
        old, new = [rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 9)) for _ in range(2)]
        assert line_edits(old, new) == plain_edits(old, new)
    many = [str(i) for i in range(200_000)]
    assert line_edits(many, many[:70] + ["x"] + many[70:]) == [("added", 71, "x")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_diff_turns_stage_into_prod(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    edits = {}
    for r in definition_jobs.definition_line_diff(spark, folder).collect():
        edits.setdefault(tuple(r[:3]), []).append(r)
    texts = {}
    for r in definition_jobs._named_latest(spark, folder).collect():
        texts.setdefault((r.db_name, r.schema_key, r.name_key), {})[r.server] = split_lines(r.definition)
    assert edits
    for key, sides in texts.items():
        if len(sides) == 2:
            mine = edits.pop(key, [])
            removed = {r.line_no: r.line for r in mine if r.action == "removed"}
            lines = [x for i, x in enumerate(sides["stage"], 1) if removed.get(i) != x]
            for r in sorted([r for r in mine if r.action == "added"], key=lambda r: r.line_no):
                lines.insert(r.line_no - 1, r.line)
            assert lines == sides["prod"]
            both = {r.line for r in mine if r.action == "added"} & set(removed.values())
            assert all(r.moved == (r.line in both) for r in mine)
    assert not edits


def test_one_edit_pairs_equal_trying_all(spark):
    rng = random.Random(12)
    texts = {"".join(rng.choices("abé🎉", k=rng.randint(0, 5))) for _ in range(400)}
    edits = lambda t: {t[:i] + c + t[j:] for i in range(len(t) + 1) for j in (i, i + 1) for c in ("", *"abé🎉") if j <= len(t)} - {t}
    want = sorted({tuple(sorted((t, e))) for t in texts for e in edits(t) & texts})
    df = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "t string")
    assert sorted(map(tuple, one_edit_pairs(df, "t").collect())) == want
