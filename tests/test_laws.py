"""Jobs that SQL cannot state, checked by laws, round trips and brute force.

Each test runs a job over a whole scale folder (sf0.01 and the folder of
odd rows) and checks its result against a plain Python computation over the
same rows, or against another job it must agree with.
"""

import collections
import os
import re

import pytest
import regex
from pyspark.sql import functions as F

from rowkeeper.functions import patterns as P
from rowkeeper.functions import sqltext as Q
from rowkeeper.operators import sync as S
from rowkeeper.plans import (definition_jobs, numeral_jobs, stats_jobs, sync_jobs, text_jobs)
from rowkeeper.plans.common import ACCOUNT_COMMON, load

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


# --- synchronisation -------------------------------------------------------

def test_diff_tables_counts_equal_summary(spark, folder):
    diff = {r.op: r.n for r in sync_jobs.diff_tables(spark, folder).groupBy("op").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    summary = {r.op: r.rows for r in sync_jobs.diff_summary(spark, folder).collect()}
    for op in ("insert", "update", "delete", "conflict"):
        assert diff.get(op, 0) == summary[op]


def test_applying_the_diff_gives_the_source(spark, folder):
    src = load(spark, folder, "accounts").select("account_id", *ACCOUNT_COMMON)
    tgt = load(spark, folder, "accounts_copy").select("account_id", *ACCOUNT_COMMON)
    diff = sync_jobs.diff_tables(spark, folder)
    applied = S.apply_change_set(tgt, diff, ["account_id"])
    # conflicts carry no values: those keys are settled from the source by hand
    conflicted = diff.filter(F.col("op") == "conflict").select("account_id")
    fixed = applied.join(conflicted, "account_id", "left_anti").unionByName(
        src.join(conflicted, "account_id", "left_semi"))
    counts = {r.op: r.rows for r in S.diff_summary(src, fixed, ["account_id"]).collect()}
    assert counts["same"] == src.count()
    assert counts["insert"] == counts["update"] == counts["delete"] == counts["conflict"] == 0


def test_diff_cells_per_column_equal_changed_cells_by_column(spark, folder):
    cells = collections.Counter(r.column_name for r in sync_jobs.diff_cells(spark, folder).collect())
    by_col = {r.column_name: r.cells for r in sync_jobs.changed_cells_by_column(spark, folder).collect()}
    assert dict(cells) == by_col


def test_two_table_sync_makes_copy_equal(spark, folder):
    new = sync_jobs.two_table_sync(spark, folder)
    src = load(spark, folder, "accounts")
    counts = {r.op: r.rows for r in S.diff_summary(src.select("account_id", *ACCOUNT_COMMON),
                                                    new.select("account_id", *ACCOUNT_COMMON),
                                                    ["account_id"]).collect()}
    assert counts["same"] == src.count() and sum(counts.values()) == counts["same"]


def test_upsert_replaces_changed_keys_only(spark, folder):
    since = "2026-03-01 00:00:00"
    new = {r.account_id: r for r in sync_jobs.incremental_account_upsert(spark, folder, since).collect()}
    src = load(spark, folder, "accounts").collect()
    copy = load(spark, folder, "accounts_copy").collect()
    changed = {r.account_id for r in src if str(r.updated_at) >= since}
    want_keys = changed | {r.account_id for r in copy}
    assert set(new) == want_keys
    for r in src:
        if r.account_id in changed:
            assert all(getattr(new[r.account_id], c) == getattr(r, c) for c in ACCOUNT_COMMON if c != "balance")


def test_change_log_updates_equal_diff_cells(spark, folder):
    log = sync_jobs.change_log_capture(spark, folder)
    ups = {(r.account_id, r.column_name, r.old_value, r.new_value)
           for r in log.filter(F.col("op") == "update").collect()}
    cells = {(r.account_id, r.column_name, r.old_value, r.new_value)
             for r in sync_jobs.diff_cells(spark, folder).collect()}
    assert cells <= ups
    ins = log.filter(F.col("op") == "insert").select("account_id").distinct().count()
    assert ins == dict((r.op, r.rows) for r in sync_jobs.diff_summary(spark, folder).collect())["insert"]


# --- approximate jobs against exact counts ---------------------------------


def test_approximate_profile_is_close_to_exact(spark, folder):
    exact = {r.column_name: r for r in stats_jobs.profile_columns(spark, folder).collect()}
    for r in stats_jobs.profile_columns_approx(spark, folder).collect():
        e = exact[r.column_name]
        assert (r.rows, r.nulls, r.min_value, r.max_value) == (e.rows, e.nulls, e.min_value, e.max_value)
        assert abs(r.distinct_approx - e.distinct_values) <= max(2.0, 0.05 * e.distinct_values)


def test_depth_histogram_covers_every_value(spark, folder):
    rows = stats_jobs.value_histogram_depth(spark, folder).orderBy("bucket").collect()
    n = load(spark, folder, "table_accesses").filter(F.col("duration_ms").isNotNull()).count()
    assert sum(r.rows for r in rows) == n
    for a, b in zip(rows, rows[1:]):
        assert a.hi <= b.lo


def test_statistics_report_flags_unique_columns(spark, folder):
    acc = load(spark, folder, "accounts").collect()
    for r in stats_jobs.table_statistics_report(spark, folder).collect():
        if r.data_type.startswith("array"):
            continue
        vals = [getattr(x, r.column_name) for x in acc]
        filled = [v for v in vals if v is not None]
        assert r.nulls == len(vals) - len(filled)
        assert r.is_key == (len(filled) == len(vals) and len(set(filled)) == len(vals))


# --- text ------------------------------------------------------------------

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


def test_masked_exports_hide_addresses(spark, folder):
    t = text_jobs.masked_ticket_export(spark, folder).collect()
    assert len(t) == load(spark, folder, "tickets").count()
    assert not any(EMAIL.search(r.body or "") or EMAIL.search(r.subject or "") for r in t)
    a = text_jobs.masked_account_export(spark, folder)
    assert a.count() == load(spark, folder, "accounts").count()
    assert not any(EMAIL.search(r.note or "") for r in a.select("note").collect())


def test_non_ascii_report_by_brute_force(spark, folder):
    got = collections.Counter((r.account_id, r.column_name, r.pos, r.ch)
                              for r in text_jobs.non_ascii_report(spark, folder).collect())
    want = collections.Counter()
    for r in load(spark, folder, "accounts").select("account_id", "full_name", "city", "note").collect():
        for col in ("full_name", "city", "note"):
            for i, ch in enumerate(getattr(r, col) or "", start=1):
                if not (32 <= ord(ch) <= 126):
                    want[(r.account_id, col, i, ch)] += 1
    assert got == want


def test_definition_alphabet_by_brute_force(spark, folder):
    got = {(r.server, r.ch): (r.n, r.rows) for r in text_jobs.definitions_alphabet_by_server(spark, folder).collect()}
    n, rows = collections.Counter(), collections.Counter()
    for r in definition_jobs.definitions(spark, folder).select("server", "definition").collect():
        text = r.definition or ""
        for ch, k in collections.Counter(text).items():
            n[(r.server, ch)] += k
            rows[(r.server, ch)] += 1
    assert got == {k: (n[k], rows[k]) for k in n}


def test_identity_clusters_by_union_find(spark, folder):
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in text_jobs.identity_clusters(spark, folder).collect()}
    links = text_jobs.identity_links(spark, folder).collect()
    parent = {a: a for a in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for r in links:
        by_key[r.group_key].append(r.account_id)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(set)
    for a in got:
        groups[find(a)].add(a)
    for root, members in groups.items():
        for a in members:
            assert got[a] == (min(members), len(members))


# --- definitions -----------------------------------------------------------

def test_pieces_join_back_to_the_text(spark, folder):
    limit = 300
    pieces = definition_jobs.long_text_pieces(spark, folder, limit).collect()
    texts = {r.def_id: r.definition for r in load(spark, folder, "object_definitions").collect()}
    by = collections.defaultdict(list)
    for r in pieces:
        assert 0 < len(r.piece) <= limit
        by[r.def_id].append((r.piece_no, r.piece))
    for k, text in texts.items():
        parts = [p for _, p in sorted(by.get(k, []))]
        assert "".join(parts) == (text or "")
        assert [n for n, _ in sorted(by.get(k, []))] == list(range(1, len(parts) + 1))


def test_closure_by_breadth_first_search(spark, folder):
    edges = collections.defaultdict(set)
    for r in definition_jobs.definition_dependencies(spark, folder).collect():
        edges[(r.server, r.db_name, r.object_name)].add(r.ref_name)
    want = {}
    for (server, db, start), _ in edges.items():
        seen, frontier, depth = {}, [start], 0
        while frontier:
            depth += 1
            nxt = []
            for node in frontier:
                for m in edges.get((server, db, node), ()):
                    if m not in seen:
                        seen[m] = depth
                        nxt.append(m)
            frontier = nxt
        for m, d in seen.items():
            want[(server, db, start, m)] = d
    got = {(r.server, r.db_name, r.object_name, r.dep_name): r.depth
           for r in definition_jobs.dependency_closure(spark, folder).collect()}
    assert got == want


def test_deploy_levels_follow_every_edge(spark, folder):
    lv = {(r.server, r.db_name, r.object_name): r.level
          for r in definition_jobs.deploy_order(spark, folder).collect()}
    deps = definition_jobs.definition_dependencies(spark, folder).collect()
    for r in deps:
        a, b = lv.get((r.server, r.db_name, r.object_name)), lv.get((r.server, r.db_name, r.ref_name))
        if a is not None:
            assert b is not None and a > b
    has_out = {(r.server, r.db_name, r.object_name) for r in deps}
    for k, level in lv.items():
        if k not in has_out:
            assert level == 0


def test_comparison_report_by_brute_force(spark, folder):
    got = {(r.db_name, r.schema_name, r.object_name): r.status
           for r in definition_jobs.definition_comparison_report(spark, folder).collect()}
    latest = {}
    for r in definition_jobs.module_name_catalog(spark, folder).join(
            definition_jobs.definitions(spark, folder).select("def_id", "definition", "modified_at"),
            "def_id").collect():
        if r.object_name is None:
            continue
        k = (r.server, r.db_name, (r.schema_name or "dbo").lower(), r.object_name.lower())
        if k not in latest or (r.modified_at, r.def_id) > latest[k][0]:
            latest[k] = ((r.modified_at, r.def_id), r.definition)

    def norm(t):
        return re.sub(r"\s+", " ", t.lower()).strip(" ")

    names = {k[1:] for k in latest}
    assert set(got) == names
    for name in names:
        p, s = latest.get(("prod", *name)), latest.get(("stage", *name))
        want = ("only_prod" if s is None else "only_stage" if p is None else "same" if p[1] == s[1]
                else "same_normalised" if norm(p[1]) == norm(s[1]) else "different")
        assert got[name] == want


# --- numerals --------------------------------------------------------------

DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


def _valid(numeral, base):
    return (numeral is not None and base is not None and 2 <= base <= 36 and numeral != ""
            and all(c in DIGITS[:base] for c in numeral.lower()))


def _in_base(n, b):
    out = ""
    while True:
        n, d = divmod(n, b)
        out = DIGITS[d] + out
        if n == 0:
            return out


def _rows(spark, folder):
    return load(spark, folder, "numeral_rows").collect()


def test_numeral_values_and_bases_by_python_integers(spark, folder):
    src = {r.entry_id: r for r in _rows(spark, folder)}
    vals = {r.entry_id: r for r in numeral_jobs.numeral_values(spark, folder).collect()}
    assert set(vals) == set(src)
    for k, r in src.items():
        ok = _valid(r.numeral, r.base)
        assert (vals[k].reason == "ok") == ok
        if ok:
            assert vals[k].value == str(int(r.numeral, r.base))
    for r in numeral_jobs.numeral_to_base(spark, folder).collect():
        v = int(src[r.entry_id].numeral, src[r.entry_id].base)
        assert (r.value_b36, r.value_b2) == (_in_base(v, 36), _in_base(v, 2))


def test_ledger_totals_by_python_integers(spark, folder):
    tot = collections.defaultdict(int)
    rows, bad = collections.Counter(), collections.Counter()
    for r in _rows(spark, folder):
        rows[r.ledger] += 1
        if _valid(r.numeral, r.base):
            tot[r.ledger] += int(r.numeral, r.base)
        else:
            bad[r.ledger] += 1
    got = {r.ledger: r for r in numeral_jobs.numeral_ledger_totals(spark, folder).collect()}
    assert set(got) == set(rows)
    for led, r in got.items():
        assert (r.rows, r.bad_rows, r.total, r.total_hex) == (rows[led], bad[led], str(tot[led]),
                                                              _in_base(tot[led], 16))


def test_daily_totals_by_python_integers(spark, folder):
    day_tot = collections.defaultdict(int)
    for r in _rows(spark, folder):
        if _valid(r.numeral, r.base):
            day_tot[(r.ledger, r.entered_at.date())] += int(r.numeral, r.base)
    got = numeral_jobs.numeral_daily_totals(spark, folder).orderBy("ledger", "day").collect()
    running = collections.defaultdict(int)
    for r in got:
        t = day_tot.get((r.ledger, r.day), 0)
        running[r.ledger] += t
        assert (r.total, r.running_total) == (str(t), str(running[r.ledger]))


def test_hex_sums_by_python_integers(spark, folder):
    tot, n = collections.defaultdict(int), collections.Counter()
    for r in _rows(spark, folder):
        if r.base == 16 and _valid(r.numeral, r.base):
            tot[r.ledger] += int(r.numeral, 16)
            n[r.ledger] += 1
    got = {r.ledger: (r.rows, r.total_hex) for r in numeral_jobs.hex_ledger_sums(spark, folder).collect()}
    assert got == {k: (n[k], _in_base(tot[k], 16)) for k in n}


# --- change feed -----------------------------------------------------------

def test_version_history_by_brute_force(spark, folder):
    from rowkeeper.plans import change_jobs
    start = {r.account_id: r for r in change_jobs.start_state(spark, folder).collect()}
    acc = change_jobs.assessed(spark, folder).filter("accepted").collect()
    events = collections.defaultdict(list)
    for k, r in start.items():
        events[k].append(((0, -1, -1), "start", r.email, r.phone, r.status, r.balance, r.updated_at, None))
    for r in acc:
        events[r.account_id].append(((1, r.seq, r.change_id), r.op, r.email, r.phone, r.status, r.balance,
                                     r.changed_at, r.change_id))
    want = set()
    for k, evs in events.items():
        evs.sort(key=lambda e: e[0])
        version = 0
        for i, e in enumerate(evs):
            if e[1] == "delete":
                continue
            valid_to = evs[i + 1][6] if i + 1 < len(evs) else None
            want.add((k, version, *e[2:6], e[6], valid_to, e[7]))
            version += 1
    got = {tuple(r) for r in change_jobs.account_history_versions(spark, folder).collect()}
    assert got == want


def test_change_audit_by_brute_force(spark, folder):
    from rowkeeper.plans import change_jobs, stream_jobs
    state = {r.account_id: (r.email, r.phone, r.status, r.balance)
             for r in change_jobs.start_state(spark, folder).collect()}
    acc = sorted(change_jobs.assessed(spark, folder).filter("accepted").collect(),
                 key=lambda r: (r.account_id, r.seq, r.change_id))
    names = ["email", "phone", "status", "balance"]
    want = set()
    for r in acc:
        before = state.get(r.account_id)
        after = None if r.op == "delete" else (r.email, r.phone, r.status, r.balance)
        if before is not None or after is not None:
            b, a = before or (None,) * 4, after or (None,) * 4
            for i, c in enumerate(names):
                if b[i] != a[i]:
                    want.add((r.change_id, c, b[i], a[i]))
        if after is None:
            state.pop(r.account_id, None)
        else:
            state[r.account_id] = after

    def back(c, v):
        return None if v is None else float(v) if c == "balance" else v

    got = {(r.change_id, r.column_name, back(r.column_name, r.old_value), back(r.column_name, r.new_value))
           for r in stream_jobs.change_audit_stream(spark, folder).collect()}
    assert got == want


def test_definition_lines_by_brute_force(spark, folder):
    texts = collections.defaultdict(dict)
    for r in definition_jobs._named_latest(spark, folder).collect():
        texts[(r.db_name, r.schema_key, r.name_key)][r.server] = r.definition
    want = set()
    for k, sides in texts.items():
        if len(sides) < 2:
            continue
        counts = [collections.Counter(re.sub(r"\r$", "", ln) for ln in sides[s].split("\n"))
                  for s in ("prod", "stage")]
        for line in set(counts[0]) | set(counts[1]):
            if counts[0][line] != counts[1][line]:
                want.add((*k, line, counts[0][line], counts[1][line]))
    got = {tuple(r) for r in definition_jobs.compare_definition_lines(spark, folder).collect()}
    assert got == want


# --- more brute force over definitions and text ---------------------------

def _defs(spark, folder):
    return {r.def_id: r for r in definition_jobs.definitions(spark, folder).collect()}


def _strip(t):
    return regex.sub(Q.COMMENTS, " ", t)


def test_object_kind_counts_by_brute_force(spark, folder):
    names = {r.def_id: r for r in definition_jobs.module_name_catalog(spark, folder).collect()}
    want = collections.defaultdict(lambda: [set(), 0, 0])
    for k, r in _defs(spark, folder).items():
        g = want[(r.server, r.db_name, names[k].kind)]
        g[0].add(k)
        g[1] += len(r.definition)
        g[2] = max(g[2], len(r.definition))
    got = {(r.server, r.db_name, r.kind): (r.objects, r.total_chars, r.max_chars)
           for r in definition_jobs.object_kind_counts(spark, folder).collect()}
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in want.items()}


def test_long_definitions_by_brute_force(spark, folder):
    limit = definition_jobs.PIECE_LIMIT
    pieces = collections.Counter(r.def_id for r in definition_jobs.long_text_pieces(spark, folder).collect())
    want = {k: (len(r.definition), r.definition.count("\n") + 1, pieces[k])
            for k, r in _defs(spark, folder).items() if len(r.definition) > limit}
    got = {r.def_id: (r.chars, r.lines, r.pieces) for r in definition_jobs.long_definitions(spark, folder).collect()}
    assert got == want


def test_objects_using_table_by_brute_force(spark, folder):
    pat = regex.compile(Q.table_reference("fin", "ledger_entry"))
    want = {k: len(pat.findall(_strip(r.definition))) for k, r in _defs(spark, folder).items()}
    want = {k: n for k, n in want.items() if n}
    got = {r.def_id: r.hits for r in definition_jobs.objects_using_table(spark, folder).collect()}
    assert got == want


def test_deploy_plan_by_brute_force(spark, folder):
    names = {r.def_id: r.object_name for r in definition_jobs.module_name_catalog(spark, folder).collect()}
    latest = {}
    for k, r in _defs(spark, folder).items():
        key = (r.server, r.db_name, r.object_id)
        if key not in latest or (r.modified_at, r.def_id) > (latest[key].modified_at, latest[key].def_id):
            latest[key] = r
    want = set()
    for db, oid in {(k[1], k[2]) for k in latest}:
        p, s = latest.get(("prod", db, oid)), latest.get(("stage", db, oid))
        if s is None:
            want.add((db, oid, names[p.def_id], "create", p.definition))
        elif p is None:
            want.add((db, oid, names[s.def_id], "drop", None))
        elif p.definition != s.definition:
            want.add((db, oid, names[p.def_id], "alter", p.definition))
    got = {tuple(r) for r in definition_jobs.definition_deploy_plan(spark, folder).collect()}
    assert got == want


def test_mask_in_text_by_brute_force(spark, folder):
    email, number = regex.compile(P.EMAIL), regex.compile(P.NUMBER_RUN)
    got = {r.account_id: (r.masked, r.email_hits, r.number_hits)
           for r in text_jobs.mask_in_text(spark, folder).collect()}
    for r in load(spark, folder, "accounts").select("account_id", "note").collect():
        if r.note is None:
            assert got[r.account_id] == (None, 0, 0)
            continue
        step = email.sub(P.EMAIL_TOKEN, r.note)
        want = (number.sub(P.NUMBER_TOKEN, step), len(email.findall(r.note)), len(number.findall(step)))
        assert got[r.account_id] == want


def test_personal_data_columns_by_brute_force(spark, folder):
    email, number = regex.compile(P.EMAIL), regex.compile(P.NUMBER_RUN)
    want = set()
    for name in ["accounts", "accounts_copy", "row_changes", "tickets"]:
        df = load(spark, folder, name)
        cols = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
        rows = df.select(*cols).collect()
        for c in cols:
            vals = [getattr(r, c) for r in rows if getattr(r, c) is not None]
            e = sum(1 for v in vals if email.search(v))
            n = sum(1 for v in vals if number.search(email.sub(P.EMAIL_TOKEN, v)))
            if e or n:
                want.add((name, c, len(vals), e, n))
    got = {tuple(r) for r in text_jobs.personal_data_columns(spark, folder).collect()}
    assert got == want


def test_table_set_report_adds_up(spark, folder):
    rep = {(r.table_name, r.op): r.rows for r in sync_jobs.sync_table_set(spark, folder).collect()}
    acc = {r.op: r.rows for r in sync_jobs.diff_summary(spark, folder).collect()}
    for op in ("insert", "delete", "same"):
        assert rep[("accounts", op)] == acc[op]
    copy_keys = load(spark, folder, "accounts_copy").groupBy("account_id").count()
    assert rep[("accounts", "conflict")] == copy_keys.filter("count > 1").count()
    assert rep[("accounts", "schema_add")] == 1 and rep[("accounts", "schema_drop")] == 1


def test_table_overview_by_brute_force(spark, folder):
    from rowkeeper.sources.tables import DOMAIN_TABLES
    got = {r.table_name: (r.rows, r.columns, r.key_columns) for r in stats_jobs.table_overview(spark, folder).collect()}
    assert set(got) == set(DOMAIN_TABLES)
    for name in DOMAIN_TABLES:
        df = load(spark, folder, name)
        rows = df.collect()
        keys = []
        for f in df.schema:
            if f.dataType.typeName() in ("array", "map", "struct"):
                continue
            vals = [getattr(r, f.name) for r in rows]
            if all(v is not None for v in vals) and len(set(vals)) == len(vals) and vals:
                keys.append(f.name)
        assert got[name] == (len(rows), len(df.columns), ",".join(keys))
