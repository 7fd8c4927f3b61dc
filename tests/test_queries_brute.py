"""Queries without reference SQL, checked against direct computations on the same tables."""

import datetime as dt
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

import brute
from tidemark.plans import reports, runs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return str(Path(data_dir) / request.param)


def test_fit_text_width(spark, root):
    got = {r.person_id: r.name for r in reports.fit_text_width(spark, root).collect()}
    want = {r["person_id"]: r["name"] for r in brute.cleaned_person(root)}
    assert got == want


def test_text_repair_summary(spark, root):
    got = {r.column_name: r.asDict() for r in reports.text_repair_summary(spark, root).collect()}
    w = brute.widths(root)
    rows = brute.table(root, "person")
    assert set(got) == set(w)
    for col, (_, width) in w.items():
        n_null = sum(r[col] is None for r in rows)
        if col == "name":
            raws = [bytes(r[col]) for r in rows if r[col] is not None]
            repaired = [x for x in raws if not brute.is_valid(x)]
            fitted = [brute.fit_by_loop(x, width) for x in repaired]
            shortened = sum(f is not None and f != x.decode("utf-8", "replace") for x, f in zip(repaired, fitted))
            nulled = sum(f is None for f in fitted)
            over = sum(len(brute.fit_by_loop(x, width).encode()) > width for x in raws if brute.fit_by_loop(x, width) is not None)
            expect = (len(rows), n_null, len(repaired), shortened, nulled, over)
        else:
            over = sum(r[col] is not None and len(r[col].encode()) > width for r in rows)
            expect = (len(rows), n_null, 0, 0, 0, over)
        g = got[col]
        assert (g["n_rows"], g["n_null"], g["n_repaired"], g["n_shortened"], g["n_nulled"], g["n_over_width"]) == expect


def test_destination_reconcile(spark, root):
    got = {r.person_id: (r.problem, r.n_dest_rows) for r in reports.destination_reconcile(spark, root).collect()}
    src = {r["person_id"]: r for r in brute.cleaned_person(root)}
    dest = defaultdict(list)
    for r in brute.table(root, "dw_person"):
        dest[r["person_id"]].append(r)
    cols = ["name", "email", "country_code", "status", "date_created", "date_modified", "row_version", "notes"]
    want = {}
    for k in set(src) | set(dest):
        n = len(dest.get(k, []))
        if n > 1:
            want[k] = ("duplicate", n)
        elif n == 0:
            want[k] = ("missing", 0)
        elif k not in src:
            want[k] = ("extra", 1)
        elif any(src[k][c] != dest[k][0][c] for c in cols):
            want[k] = ("stale", 1)
    assert got == want


def test_approx_distinct_audited_keys_accuracy(spark, root):
    rows = brute.table(root, "auditlog", "table_name, CAST(date_created AS DATE) AS day, value")
    exact, n = defaultdict(set), Counter()
    for r in rows:
        exact[(r["table_name"], r["day"])].add(r["value"])
        n[(r["table_name"], r["day"])] += 1
    got = {(r.table_name, r.day): (r.n_rows, r.approx_keys) for r in reports.approx_distinct_audited_keys(spark, root).collect()}
    assert set(got) == set(exact)
    close = sum(abs(a - len(exact[k])) <= 0.05 * len(exact[k]) for k, (_, a) in got.items())
    assert close >= 0.95 * len(got)
    assert all(a <= rows_ and rows_ == n[k] for k, (rows_, a) in got.items())


def test_balanced_key_splits_laws(spark, root):
    keys = sorted(r["invoice_id"] for r in brute.table(root, "invoice", "invoice_id"))
    splits = sorted(reports.balanced_key_splits(spark, root).collect(), key=lambda r: r.split_no)
    n, parts = len(keys), len(splits)
    assert parts == 64 and splits[0].key_lo == keys[0] - 1 and splits[-1].key_hi == keys[-1]
    for a, b in zip(splits, splits[1:]):
        assert a.key_hi == b.key_lo
    assert sum(s.n_rows for s in splits) == n
    for s in splits:
        assert s.n_rows == sum(s.key_lo < k <= s.key_hi for k in keys)
        assert abs(sum(k <= s.key_hi for k in keys) - s.split_no * n / parts) <= 0.01 * n + 1e-9


def test_initial_full_load(spark, root, tmp_path):
    out = runs.initial_full_load(spark, root, str(tmp_path / "store"), clock=dt.datetime(2025, 1, 1))
    w = brute.widths(root)
    want = sorted(
        (r["person_id"], r["name"], r["email"], r["row_version"])
        for r in brute.cleaned_person(root)
        if brute.reject_of(r, w) is None
    )
    got = sorted((r.person_id, r.name, r.email, r.row_version) for r in out.collect())
    assert got == want


def test_chunked_backfill_laws(spark, root):
    runs_ = sorted(reports.chunked_backfill(spark, root).collect(), key=lambda r: r.run_no)
    keys = [r["invoice_id"] for r in brute.table(root, "invoice", "invoice_id")]
    assert sum(r.n_rows for r in runs_) == len(keys)
    for a, b in zip(runs_, runs_[1:]):
        assert a.key_hi <= b.key_lo
    assert all(0 < r.key_hi - r.key_lo <= 250000 for r in runs_)
    assert math.isclose(len(runs_), len({(k - min(keys)) // 250000 for k in keys}))
