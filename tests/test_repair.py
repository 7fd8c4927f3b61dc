"""Deletions and missed rows: what a run leaves in the store, and that a second one finds nothing."""

from collections import Counter
from pathlib import Path

import pytest

import brute
from tidemark.plans import repair, runs
from tidemark.sources.tables import ParquetTable


@pytest.fixture
def store(spark, data_dir, tmp_path):
    root = str(Path(data_dir) / "sf0.01")
    names = {"dw_person": "dw_person", "person_name_landing": "person_name_landing", "invoice_landing": "invoice_landing", "auditlog": "auditlog", "keylog": "sync_log"}
    for name, given in names.items():
        rows = spark.read.parquet(f"{root}/{given}.parquet")
        ParquetTable(spark, f"{tmp_path}/{name}").replace(rows.drop("max_record_pull"))
    return root, str(tmp_path)


def _rows(spark, store, name):
    return Counter(tuple(r) for r in ParquetTable(spark, f"{store}/{name}").read().collect())


def test_deleted_persons_move_to_the_archive(spark, store):
    root, store = store
    before = _rows(spark, store, "dw_person")
    archived = Counter(tuple(r)[:-1] for r in repair.delete_sync(spark, root, store).collect())
    assert archived and before == archived + _rows(spark, store, "dw_person")
    assert archived == Counter({r[:-1]: n for r, n in _rows(spark, store, "dw_person_deleted").items()})
    assert repair.delete_sync(spark, root, store).count() == 0


def test_an_empty_source_removes_nothing(spark, store, tmp_path):
    root, store = store
    for name in ("person", "table_defs", "relations", "source_columns"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        (rows.limit(0) if name == "person" else rows).write.parquet(f"{tmp_path}/source/{name}.parquet")
    before = _rows(spark, store, "dw_person")
    assert repair.delete_sync(spark, f"{tmp_path}/source", store).count() == 0
    assert _rows(spark, store, "dw_person") == before


def test_missed_rows_land_once(spark, store):
    root, store = store
    before = {n: _rows(spark, store, n) for n in ("person_name_landing", "invoice_landing", "auditlog", "keylog")}
    missed = repair.missed_row_reload(spark, root, store).collect()
    landed = {n: _rows(spark, store, n) - before[n] for n in before}
    assert missed and len(missed) == landed["person_name_landing"].total() + landed["invoice_landing"].total() == landed["auditlog"].total()
    assert not landed["keylog"]
    assert repair.missed_row_reload(spark, root, store).count() == 0


def test_diverged_rows_are_repaired(spark, store):
    root, store = store
    before = brute.table(root, "dw_person")
    audited = _rows(spark, store, "auditlog")
    clock = runs.CLOCK
    latest = {}
    for r in before:
        latest[r["person_id"]] = max(latest.get(r["person_id"], r), r, key=lambda x: x["dw_loaded_at"])
    want, changed, widths = dict(latest), set(), brute.widths(root)
    for r in brute.cleaned_person(root):
        if brute.reject_of(r, widths) is None:
            old = latest.get(r["person_id"])
            new = {c: r[c] for c in before[0] if c != "dw_loaded_at"} | {"dw_loaded_at": old["dw_loaded_at"] if old else clock}
            if new != old:
                changed.add(r["person_id"])
            want[r["person_id"]] = new
    got = {r.person_id: r.asDict() for r in repair.destination_repair(spark, root, store).collect()}
    assert got == want and len(got) < len(before) + len(changed)
    new_audits = _rows(spark, store, "auditlog") - audited
    assert sorted(a[3] for a in new_audits.elements()) == sorted(changed)
    assert {r.person_id: r.asDict() for r in repair.destination_repair(spark, root, store).collect()} == want
    assert (_rows(spark, store, "auditlog") - audited).total() == len(changed)


def test_own_query_in_spans_of_any_size(spark, tmp_path):
    """Made-up invoices with a long stretch of missing keys, and later ones that the query leaves out."""
    ids = [*range(10, 60), *range(10_000_000, 10_000_040), 10_000_900]
    rows = [(i, i % 7, "paid" if i % 3 and i < 10_000_900 else "open") for i in ids]
    invoices = spark.createDataFrame(rows, "invoice_id long, customer_id long, status string").selectExpr("*", "1.5 as amount", "date'2024-01-01' as invoice_date")
    invoices.write.parquet(f"{tmp_path}/invoice.parquet")
    spark.createDataFrame([(1, "DE"), (2, None)], "person_id long, country_code string").write.parquet(f"{tmp_path}/person.parquet")
    defs = [("db1.person", "person_id", None, None, None, None), ("db2.invoice", "invoice_id", "date_modified", 20, None, None)]
    spark.createDataFrame(defs, "table_name string, pk string, update_column string, max_record_pull long, query string, key_query string").write.parquet(f"{tmp_path}/table_defs.parquet")
    spark.createDataFrame([], "relation_name string, parent_table string, target_table string, key_column string, fk_columns array<string>, enabled boolean").write.parquet(f"{tmp_path}/relations.parquet")
    spark.createDataFrame([], "table_name string, column_name string, ordinal int, data_type string, byte_width int, is_nullable boolean").write.parquet(f"{tmp_path}/source_columns.parquet")
    paid = sorted((i, "DE" if c == 1 else None) for i, c, status in rows if status == "paid")
    for cap in (None, 7, 10**9):
        store = f"{tmp_path}/store{cap}"
        got = runs.custom_query_sync(spark, str(tmp_path), store, cap)
        assert sorted((r.invoice_id, r.country_code) for r in got.collect()) == paid
        log = ParquetTable(spark, f"{store}/keylog").read().collect()
        assert max(r.value for r in log) == paid[-1][0] and len(log) < 30
        assert ParquetTable(spark, f"{store}/auditlog").read().count() == len(paid)
    with pytest.raises(ValueError):
        runs.custom_query_sync(spark, str(tmp_path), f"{tmp_path}/none", key_query=None)
