"""Streaming jobs: restart without loss or repeats, late rows never win."""

import datetime as dt
import decimal

from tidemark.sources.tables import ParquetTable
from tidemark.streaming import jobs

D = dt.datetime
LOG = "table_name string, name string, value bigint, date_created timestamp_ntz, run_id bigint"


def test_append_survives_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(0, 50).selectExpr("id AS invoice_id", "id % 7 AS customer_id").write.parquet(src)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    jobs.invoice_append(spark, src, landing, ckpt)
    jobs.invoice_append(spark, src, landing, ckpt)  # restart: nothing new, nothing repeated
    spark.range(50, 80).selectExpr("id AS invoice_id", "id % 7 AS customer_id").write.mode("append").parquet(src)
    jobs.invoice_append(spark, src, landing, ckpt)
    got = sorted(r.invoice_id for r in spark.read.parquet(landing).collect())
    assert got == list(range(80))


def test_current_table_ignores_late_older_rows(spark, tmp_path):
    src = str(tmp_path / "log")
    spark.createDataFrame([("t", "k", 5, D(2024, 1, 2), 2)], LOG).write.parquet(src)
    table = ParquetTable(spark, str(tmp_path / "current"))
    ckpt = str(tmp_path / "ckpt")
    jobs.current_table(spark, src, table, ["table_name", "name"], ["date_created", "run_id"], ckpt)
    # a late, older commit arrives in a later batch, with an exact repeat
    spark.createDataFrame(
        [("t", "k", 3, D(2024, 1, 1), 1), ("t", "k", 3, D(2024, 1, 1), 1), ("t", "j", 1, D(2024, 1, 1), 1)], LOG
    ).write.mode("append").parquet(src)
    jobs.current_table(spark, src, table, ["table_name", "name"], ["date_created", "run_id"], ckpt)
    got = {(r.name, r.value) for r in table.read().collect()}
    assert got == {("k", 5), ("j", 1)}


def test_audit_hourly_counts_across_batches(spark, tmp_path):
    src = str(tmp_path / "audit")
    schema = "id bigint, table_name string, col_name string, value bigint, date_created timestamp_ntz"
    spark.createDataFrame([(1, "t", "k", 1, D(2024, 1, 1, 10, 5)), (2, "t", "k", 1, D(2024, 1, 1, 10, 50))], schema).write.parquet(src)
    partials, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    jobs.audit_hourly_partials(spark, src, partials, ckpt)
    # rows out of time order, one of them for an hour already reported
    spark.createDataFrame([(3, "t", "k", 2, D(2024, 1, 1, 10, 1)), (4, "t", "k", 2, D(2024, 1, 1, 9, 0))], schema).write.mode("append").parquet(src)
    jobs.audit_hourly_partials(spark, src, partials, ckpt)
    got = {(r.hour, r.n_rows, r.n_keys) for r in jobs.audit_hourly_view(spark, partials).collect()}
    assert got == {(D(2024, 1, 1, 10), 3, 2), (D(2024, 1, 1, 9), 1, 1)}


def test_related_parents_first_mark(spark, tmp_path):
    src = str(tmp_path / "inv")
    schema = "invoice_id bigint, customer_id bigint, date_created timestamp_ntz"
    spark.createDataFrame([(1, 17, D(2024, 1, 3)), (2, 17, D(2024, 1, 1)), (3, None, D(2024, 1, 1)), (4, 99, D(2024, 1, 1))], schema).write.parquet(src)
    parents = spark.createDataFrame([(17,), (18,)], "person_id bigint")
    table = ParquetTable(spark, str(tmp_path / "marks"))
    jobs.related_parents(spark, src, parents, table, str(tmp_path / "ckpt"))
    spark.createDataFrame([(5, 18, D(2024, 2, 1)), (6, 17, D(2023, 12, 1))], schema).write.mode("append").parquet(src)
    jobs.related_parents(spark, src, parents, table, str(tmp_path / "ckpt"))
    got = {(r.person_id, r.first_marked_at) for r in table.read().collect()}
    assert got == {(17, D(2023, 12, 1)), (18, D(2024, 2, 1))}


def test_bucketed_current_table_rewrites_touched_buckets(spark, tmp_path):
    from pyspark.sql import functions as F

    src = str(tmp_path / "landing")
    schema = "invoice_id bigint, amount bigint, run_id bigint, loaded_at timestamp_ntz"
    spark.createDataFrame([(1, 10, 1, D(2024, 1, 1)), (25, 20, 1, D(2024, 1, 1))], schema).write.parquet(src)
    table = ParquetTable(spark, str(tmp_path / "current"), F.floor(F.col("invoice_id") / F.lit(10)))
    ckpt = str(tmp_path / "ckpt")
    jobs.current_table(spark, src, table, ["invoice_id"], ["run_id", "loaded_at"], ckpt)
    first = dict(table._manifest(table.version()))
    # a newer version of invoice 1 and a late older version of invoice 25
    spark.createDataFrame([(1, 11, 2, D(2024, 1, 2)), (25, 5, 0, D(2023, 1, 1))], schema).write.mode("append").parquet(src)
    jobs.current_table(spark, src, table, ["invoice_id"], ["run_id", "loaded_at"], ckpt)
    got = {(r.invoice_id, r.amount) for r in table.read().collect()}
    assert got == {(1, 11), (25, 20)}
    spark.createDataFrame([(3, 7, 3, D(2024, 1, 3))], schema).write.mode("append").parquet(src)
    before = dict(table._manifest(table.version()))
    jobs.current_table(spark, src, table, ["invoice_id"], ["run_id", "loaded_at"], ckpt)
    after = dict(table._manifest(table.version()))
    assert after["2"] == before["2"] and after["0"] != before["0"]
    assert first.keys() == after.keys()


def test_customer_totals_follow_newer_versions(spark, tmp_path):
    schema = "invoice_id long, customer_id long, currency string, amount decimal(18,2), run_id long, loaded_at timestamp_ntz, memo string"
    at = dt.datetime(2024, 1, 1)

    def totals(*rows):
        """Land made-up versions ``(invoice, customer, currency, amount, run)`` and give all totals."""
        made = [(i, c, cur, decimal.Decimal(a) if a else None, run, at, "x") for i, c, cur, a, run in rows]
        spark.createDataFrame(made, schema).write.mode("append").parquet(f"{tmp_path}/invoice_landing.parquet")
        got = jobs.stream_customer_totals(spark, str(tmp_path), str(tmp_path / "store"))
        return {(r.customer_id, r.currency): (r.n_invoices, None if r.total_amount is None else float(r.total_amount)) for r in got.collect()}

    assert totals((1, 7, "EUR", "5.50", 2), (2, 7, "EUR", "1", 2), (3, None, "EUR", "9", 2), (4, 8, None, None, 2)) == {(7, "EUR"): (2, 6.5), (8, None): (1, None)}
    assert totals((1, 9, "USD", "4", 3), (2, 7, "EUR", "100", 1), (2, 7, "EUR", "1", 2)) == {(7, "EUR"): (1, 1.0), (9, "USD"): (1, 4.0), (8, None): (1, None)}
