"""Multi-run behaviour of the sync jobs on a small warehouse built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.clean import RejectLimitExceeded, quarantine_summary
from tidemark.plans import reports, runs
from tidemark.sources.tables import ParquetTable

D = dt.datetime
PERSON = (
    "person_id bigint, name binary, email string, country_code string, status string, "
    "date_created timestamp_ntz, date_modified timestamp_ntz, row_version bigint, notes string"
)
INVOICE = (
    "invoice_id bigint, customer_id bigint, payer_id bigint, amount decimal(18,2), currency string, status string, "
    "invoice_date date, date_created timestamp_ntz, date_modified timestamp_ntz, memo string"
)
LOG = "table_name string, name string, value bigint, date_created timestamp_ntz, run_id bigint"


def person_row(i, modified=None, name=None, email=None):
    return (i, name if name is not None else f"p{i}".encode(), email, "DE", "active", D(2024, 1, 1), modified, 1, None)


def build_warehouse(spark, root, persons, invoices=(), names=(), keylog=(), cap=None):
    spark.createDataFrame(list(persons), PERSON).write.parquet(f"{root}/person.parquet")
    spark.createDataFrame(list(names), "person_name_id bigint, person_id bigint, name_kind string, given_name string, family_name string, date_created timestamp_ntz").write.parquet(f"{root}/person_name.parquet")
    spark.createDataFrame(list(invoices), INVOICE).write.parquet(f"{root}/invoice.parquet")
    spark.createDataFrame(
        [("db1.person", "person_id", "date_modified", None, None, None),
         ("db1.person_name", "person_name_id", None, None, None, None),
         ("db2.invoice", "invoice_id", "date_modified", cap, None, None)],
        "table_name string, pk string, update_column string, max_record_pull bigint, query string, key_query string",
    ).write.parquet(f"{root}/table_defs.parquet")
    spark.createDataFrame(
        [("person_names", "db1.person", "db1.person_name", None, None, True),
         ("person_invoices", "db1.person", "db2.invoice", "person_id", ["customer_id"], True)],
        "relation_name string, parent_table string, target_table string, key_column string, fk_columns array<string>, enabled boolean",
    ).write.parquet(f"{root}/relations.parquet")
    spark.createDataFrame(
        [("db1.person", "name", 2, "VARCHAR2", 6, True), ("db1.person", "email", 3, "VARCHAR2", 8, True),
         ("db1.person", "person_id", 1, "NUMBER(19)", None, False)],
        "table_name string, column_name string, ordinal int, data_type string, byte_width int, is_nullable boolean",
    ).write.parquet(f"{root}/source_columns.parquet")
    return root


def new_store(spark, store, keylog=(), dest=()):
    ParquetTable(spark, f"{store}/keylog").replace(spark.createDataFrame(list(keylog), LOG))
    ParquetTable(spark, f"{store}/auditlog").replace(
        spark.createDataFrame([], "id bigint, table_name string, col_name string, value bigint, date_created timestamp_ntz")
    )
    dw = "person_id bigint, name string, email string, country_code string, status string, date_created timestamp_ntz, date_modified timestamp_ntz, row_version bigint, notes string, dw_loaded_at timestamp_ntz"
    ParquetTable(spark, f"{store}/dw_person").replace(spark.createDataFrame(list(dest), dw))
    return store


def _ids(df, key="person_id"):
    return sorted(r[0] for r in df.select(key).collect())


def test_first_run_loads_everything_and_rerun_loads_nothing(spark, tmp_path):
    root = build_warehouse(spark, str(tmp_path / "wh"), [person_row(i) for i in range(0, 5)])
    store = new_store(spark, str(tmp_path / "store"))
    out = runs.sync_person(spark, root, store, clock=D(2025, 1, 1))
    assert _ids(out) == [0, 1, 2, 3, 4]
    audit = ParquetTable(spark, f"{store}/auditlog").read()
    assert audit.count() == 5
    runs.sync_person(spark, root, store, clock=D(2025, 1, 1))
    committed = [(r.name, r.run_id) for r in ParquetTable(spark, f"{store}/keylog").read().collect()]
    assert {n for n, run in committed if run == 1} == {n for n, run in committed if run == 2} != set()
    assert ParquetTable(spark, f"{store}/auditlog").read().count() == 5
    assert ParquetTable(spark, f"{store}/dw_person").read().count() == 5


def test_updates_and_related_rows_are_upserted(spark, tmp_path):
    persons = [person_row(1), person_row(2, D(2024, 6, 1)), person_row(3)]
    invoices = [(10, 3, None, None, "EUR", "paid", dt.date(2024, 1, 1), D(2024, 1, 1), None, None)]
    root = build_warehouse(spark, str(tmp_path / "wh"), persons, invoices)
    keylog = [
        ("db1.person", "person_id", 3, D(2024, 5, 1), 1),
        ("db1.person", "date_modified", 1714521600000, D(2024, 5, 1), 1),
        ("db1.person", "db2_invoice_invoice_id", 9, D(2024, 5, 1), 1),
    ]
    dest = [(i, f"p{i}", None, "DE", "stale", D(2024, 1, 1), None, 1, None, D(2024, 1, 1)) for i in (1, 2, 3)]
    store = new_store(spark, str(tmp_path / "store"), keylog, dest)
    out = runs.sync_person(spark, root, store, clock=D(2025, 1, 1))
    status = {r.person_id: r.status for r in out.collect()}
    assert status == {1: "stale", 2: "active", 3: "active"}
    log = ParquetTable(spark, f"{store}/keylog").read()
    assert {r.name: r.value for r in log.where("run_id = 2").collect()}["db2_invoice_invoice_id"] == 10


def test_rejects_reach_the_limit_and_nothing_changes(spark, tmp_path):
    # Made-up over-wide values: readable names longer than the 6-byte column.
    persons = [person_row(i, name=b"far too long") for i in range(3)] + [person_row(9)]
    root = build_warehouse(spark, str(tmp_path / "wh"), persons)
    store = new_store(spark, str(tmp_path / "store"))
    with pytest.raises(RejectLimitExceeded):
        runs.sync_person(spark, root, store, clock=D(2025, 1, 1), reject_limit=3)
    assert ParquetTable(spark, f"{store}/dw_person").read().count() == 0
    assert ParquetTable(spark, f"{store}/keylog").read().count() == 0
    out = runs.sync_person(spark, root, store, clock=D(2025, 1, 1), reject_limit=4)
    assert _ids(out) == [9]
    q = ParquetTable(spark, f"{store}/quarantine").read()
    assert sorted(r.key_value for r in q.collect()) == [0, 1, 2]
    report = [r.asDict() for r in reports.quarantine_report(spark, store).collect()]
    assert report == [
        {
            "table_name": "db1.person", "column_name": "name", "run_id": 1, "quarantined_at": D(2025, 1, 1),
            "n_rows": 3, "n_keys": 3, "min_byte_length": 12, "max_byte_length": 12, "byte_width": 6,
            "max_excess_bytes": 6,
        }
    ]


def test_quarantine_summary_counts_repeated_keys_once(spark):
    rows = [
        ("t", 1, "name", 9, 6, D(2025, 1, 1), 1),
        ("t", 1, "name", 9, 6, D(2025, 1, 1), 1),
        ("t", 2, "name", 7, 6, D(2025, 1, 2), 1),
        ("t", None, "notes", 5, 4, D(2025, 1, 1), 1),
        ("t", 3, "name", 8, 6, D(2025, 2, 1), 2),
    ]
    q = spark.createDataFrame(rows, reports.QUARANTINE_SCHEMA)
    got = {(r.column_name, r.run_id): (r.n_rows, r.n_keys, r.min_byte_length, r.max_excess_bytes, r.quarantined_at)
           for r in quarantine_summary(q).collect()}
    assert got == {
        ("name", 1): (3, 2, 7, 3, D(2025, 1, 1)),
        ("notes", 1): (1, 0, 5, 1, D(2025, 1, 1)),
        ("name", 2): (1, 1, 8, 2, D(2025, 2, 1)),
    }


def test_quarantine_report_of_a_store_without_rejects(spark, tmp_path):
    assert reports.quarantine_report(spark, str(tmp_path / "empty")).count() == 0


def test_repaired_names_are_fitted(spark, tmp_path):
    persons = [person_row(1, name=b"ab\xffcdef")]
    root = build_warehouse(spark, str(tmp_path / "wh"), persons)
    store = new_store(spark, str(tmp_path / "store"))
    out = runs.sync_person(spark, root, store, clock=D(2025, 1, 1))
    assert [r.name for r in out.collect()] == ["abcdef"]


def test_capped_runs_add_up_to_one_uncapped_run(spark, tmp_path):
    invoices = [(i, None, None, None, "EUR", "open", dt.date(2024, 1, 1), D(2024, 1, 1), None, None) for i in (0, 1, 5, 17, 18, 40)]
    root = build_warehouse(spark, str(tmp_path / "wh"), [person_row(1)], invoices, cap=7)
    store = new_store(spark, str(tmp_path / "store"))
    seen = []
    for run in range(1, 10):
        got = runs.sync_invoice_append(spark, root, store, clock=D(2025, 1, 1), run_id=run)
        seen += _ids(got, "invoice_id")
    assert sorted(seen) == [0, 1, 5, 17, 18, 40]


def test_replay_after_a_stopped_run_is_absorbed(spark, tmp_path):
    persons = [person_row(i, D(2024, 12, 30)) for i in range(1, 6)]
    root = build_warehouse(spark, str(tmp_path / "wh"), persons)
    keylog = [("db1.person", "person_id", 3, D(2024, 12, 1), 1), ("db1.person", "date_modified", 1733011200000, D(2024, 12, 1), 1)]
    a = new_store(spark, str(tmp_path / "a"), keylog)
    b = new_store(spark, str(tmp_path / "b"), keylog)
    replayed = runs.restart_after_failure(spark, root, a, D(2024, 12, 31), D(2025, 1, 1))
    once = runs.sync_person(spark, root, b, clock=D(2025, 1, 1))
    cols = [c for c in once.columns if c != "dw_loaded_at"]
    assert sorted(map(tuple, replayed.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))
    assert ParquetTable(spark, f"{a}/auditlog").read().count() == 10
    assert ParquetTable(spark, f"{a}/keylog").read().select("run_id").distinct().count() == 2


def test_sync_tables_only_and_rename(spark, tmp_path):
    root = build_warehouse(spark, str(tmp_path / "wh"), [person_row(1)], names=[(3, 1, "legal", "a", "b", D(2024, 1, 1))])
    store = new_store(spark, str(tmp_path / "store"))
    report = runs.sync_all(spark, root, store, clock=D(2025, 1, 1), only="db1.person", rename="replace", schema="dw")
    got = {r.table_name: (r.dest_name, r.n_rows) for r in report.collect()}
    assert got == {"db1.person": ("dw.person", 1), "db1.person_name": ("dw.person_name", 1), "db2.invoice": ("dw.invoice", 0)}


def test_capped_first_backfill_with_a_custom_query_loads_every_row_once(spark, tmp_path):
    from tidemark.plans import sync
    from tidemark.spec import SyncConfig, TableSpec

    source = spark.createDataFrame([(i, "paid") for i in range(100, 880, 3)] + [(2000, "open")], "invoice_id bigint, status string")
    spec = TableSpec(
        "db2.invoice", "invoice_id", max_record_pull=300,
        query="SELECT * FROM invoice WHERE invoice_id > :prev AND invoice_id <= :next",
        key_query="SELECT max(invoice_id) AS invoice_id FROM invoice WHERE status = 'paid'",
    )
    config = SyncConfig([spec], [])
    keylog = ParquetTable(spark, f"{tmp_path}/keylog")
    keylog.replace(spark.createDataFrame([], LOG))
    dest = ParquetTable(spark, f"{tmp_path}/dest")
    spark.range(1).createOrReplaceTempView("invoice")
    for _ in range(5):
        sync.sync_table(spark, spec, config, lambda name: source, sync.Target(dest, "append"), sync.State(keylog), D(2025, 1, 1))
    assert _ids(dest.read(), "invoice_id") == list(range(100, 880, 3))
    last = keylog.read().agg(F.max("value")).first()[0]
    assert last == max(range(100, 880, 3))
    assert spark.table("invoice").columns == ["id"]
    spark.catalog.dropTempView("invoice")


def test_values_that_cannot_be_bound_are_quarantined(spark, tmp_path):
    from tidemark.plans import sync
    from tidemark.spec import SyncConfig, TableSpec

    # Made-up feed: one amount is no number.
    source = spark.createDataFrame([(1, "10.5"), (2, "ten"), (3, None)], "id bigint, amount string")
    columns = spark.createDataFrame([("db.t", "id", 1, "NUMBER", None, False), ("db.t", "amount", 2, "VARCHAR2", None, True)],
                                    "table_name string, column_name string, ordinal int, data_type string, byte_width int, is_nullable boolean")
    spec = TableSpec("db.t", "id")
    keylog, dest, rejects = (ParquetTable(spark, f"{tmp_path}/{n}") for n in ("keylog", "dest", "rejects"))
    keylog.replace(spark.createDataFrame([], LOG))
    dest.replace(spark.createDataFrame([], "id bigint, amount decimal(10,2)"))
    got = sync.sync_table(spark, spec, SyncConfig([spec], []), lambda name: source, sync.Target(dest), sync.State(keylog, None, rejects), D(2025, 1, 1), columns)
    assert (got.n_rows, got.n_rejected) == (2, 1)
    assert _ids(dest.read(), "id") == [1, 3]
    assert [(r.key_value, r.column_name) for r in rejects.read().collect()] == [(2, "amount")]


def test_invoices_synced_with_all_tables_become_the_current_rows(spark, tmp_path):
    invoices = [(i, None, None, None, "EUR", "new", dt.date(2024, 1, 1), D(2024, 1, 1), None, None) for i in (1, 2)]
    root = build_warehouse(spark, str(tmp_path / "wh"), [person_row(1)], invoices)
    store = new_store(spark, str(tmp_path / "store"))
    landed = spark.createDataFrame(invoices, INVOICE).withColumn("status", F.lit("old")).withColumn("run_id", F.lit(900).cast("bigint")).withColumn("loaded_at", F.lit(D(2024, 5, 1)).cast("timestamp_ntz"))
    landing = ParquetTable(spark, f"{store}/invoice_landing")
    landing.replace(landed)
    runs.sync_all(spark, root, store, clock=D(2025, 1, 1))
    latest = landing.read().groupBy("invoice_id").agg(F.max_by("status", "run_id").alias("status"))
    assert {r.status for r in latest.collect()} == {"new"}


def test_audit_ids_rise_by_the_rows_written(spark, tmp_path):
    from tidemark.plans.sync import append_audit

    log = ParquetTable(spark, f"{tmp_path}/audit")
    log.replace(spark.createDataFrame([(7, 0)], "id bigint, value bigint"))
    append_audit(log, spark.range(0, 50, numPartitions=7).select(F.col("id").alias("value")))
    assert _ids(log.read(), "id") == [7, *range(8, 58)]


def test_taking_over_appends_one_commit_of_starting_cursors(spark, data_dir, tmp_path):
    from tidemark.plans import history

    store = new_store(spark, str(tmp_path / "store"))
    found = history.take_over(spark, f"{data_dir}/sf0.001", store)
    log = ParquetTable(spark, f"{store}/keylog").read()
    assert sorted((r.table_name, r.name, r.start_value) for r in found.collect()) == sorted((r.table_name, r.name, r.value) for r in log.collect())
    assert log.select("run_id").distinct().count() == 1


def test_detection_finds_nothing_in_empty_tables(spark, tmp_path):
    from tidemark.plans import detection

    root = build_warehouse(spark, str(tmp_path / "wh"), [])
    for job in ("custom_query_extract", "updated_rows_by_time", "updated_rows_by_version", "updated_rows_sweep", "change_set"):
        assert getattr(detection, job)(spark, root).count() == 0, job
