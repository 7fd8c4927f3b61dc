"""Loads of text feeds, clustered files and sketches of keys against plain computations on the given tables."""

import datetime as dt
import decimal
import re
from pathlib import Path

import duckdb
import pytest

from tidemark.operators.clean import RejectLimitExceeded
from tidemark.plans import layout, payments, volumes
from tidemark.sources.tables import ParquetTable


def bound_payment(row):
    """The typed payment, or None if a value doesn't have its column's format."""
    ident, invoice, amount, paid_on, instalment, remark, created = row
    if amount is not None:
        if not re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", amount):
            return None
        amount = decimal.Decimal(amount).quantize(decimal.Decimal("0.01"))
    if paid_on is not None:
        try:
            paid_on = dt.date(*map(int, re.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2})", paid_on).groups()))
        except (AttributeError, ValueError):
            return None
    if instalment is not None:
        if not re.fullmatch("-?[0-9]+", instalment) or not -(2**31) <= int(instalment) < 2**31:
            return None
        instalment = int(instalment)
    if remark is not None:
        try:
            text = remark.decode("utf-8")
            if len(remark) > 60:
                return None
        except UnicodeDecodeError:
            text = remark.decode("latin-1")
            while len(text.encode()) > 60:
                text = text[:-1]
        remark = text
    return ident, invoice, amount, paid_on, instalment, remark, created


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payments(spark, data_dir, tmp_path, folder):
    root = str(Path(data_dir) / folder)
    feed = duckdb.sql(f"SELECT payment_id, invoice_id, amount, paid_on, instalment, remark, date_created FROM '{root}/payment_feed.parquet'").fetchall()
    want = [p for p in map(bound_payment, feed) if p]
    names = ["payment_id", "invoice_id", "amount", "paid_on", "instalment", "remark", "date_created"]
    got = payments.payment_load(spark, root, str(tmp_path)).select(names)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    rejects = ParquetTable(spark, f"{tmp_path}/payment_rejects").read()
    assert rejects.select("key_value").distinct().count() == len({f[0] for f in feed} - {w[0] for w in want})
    assert rejects.where("reason is null").isEmpty()
    with pytest.raises(RejectLimitExceeded):
        payments.payment_load(spark, root, f"{tmp_path}/limited", reject_limit=10)
    assert not ParquetTable(spark, f"{tmp_path}/limited/payment").exists()


def test_made_up_values_that_look_almost_right(spark, tmp_path):
    rows = [(1, 1, "12\n", None, None, None, None), (2, 1, None, "0000-01-01", None, None, None), (3, 1, None, "2023-02-29", None, None, None),
            (4, 1, None, None, "٣", None, None), (5, 1, "-0.5", "0001-01-01", "-0002147483648", b"\xe9" * 40, None), (6, 1, None, None, "2147483648", b"x" * 61, None)]
    schema = "payment_id long, invoice_id long, amount string, paid_on string, instalment string, remark binary, date_created timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/payment_feed.parquet")
    (kept,) = payments.payment_load(spark, str(tmp_path), str(tmp_path)).collect()
    assert (kept.payment_id, kept.amount, kept.paid_on, kept.instalment, kept.remark) == (5, decimal.Decimal("-0.50"), dt.date(1, 1, 1), -(2**31), "é" * 30)
    rejects = ParquetTable(spark, f"{tmp_path}/payment_rejects").read().collect()
    assert sorted((r.key_value, r.column_name, r.reason) for r in rejects) == [
        (1, "amount", "malformed"), (2, "paid_on", "malformed"), (3, "paid_on", "no such day"), (4, "instalment", "malformed"),
        (6, "instalment", "out of range"), (6, "remark", "too long"),
    ]


def test_a_curve_steps_from_cell_to_neighbour():
    cells = layout.hilbert_cells(4)
    assert sorted(cells) == [(x, y) for x in range(16) for y in range(16)]
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(cells, cells[1:], strict=False))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_clustered_landing_files(spark, data_dir, tmp_path, folder):
    given = spark.read.parquet(str(Path(data_dir) / folder / "invoice_landing.parquet"))
    ParquetTable(spark, f"{tmp_path}/invoice_landing").replace(given)
    files = layout.landing_layout(spark, str(tmp_path)).collect()
    after = ParquetTable(spark, f"{tmp_path}/invoice_landing").read()
    assert after.exceptAll(given).isEmpty() and given.exceptAll(after).isEmpty()
    total = sum(f.n_rows for f in files)
    assert total == given.count() and len({f.file_no for f in files}) == len(files) <= 64
    for column in ("customer_id", "invoice_date"):
        values = [r[0] for r in given.select(column).distinct().collect() if r[0] is not None]
        spans = [(f[f"min_{column}"], f[f"max_{column}"], f.n_rows) for f in files if f[f"min_{column}"] is not None]
        assert sum(sum(n for lo, hi, n in spans if lo <= v <= hi) for v in values) / total / len(values) <= 0.3


def test_trailing_estimates(spark, data_dir, tmp_path):
    root = str(Path(data_dir) / "sf0.01")
    got = {(r.table_name, r.day): r for r in volumes.rolling_key_estimates(spark, root, str(tmp_path)).collect()}
    want = duckdb.sql(f"""
        WITH log AS (SELECT DISTINCT table_name, date_created::DATE AS day, value FROM '{root}/auditlog.parquet'),
        days AS (SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM log GROUP BY 1)
        SELECT d.table_name, d.day, count(DISTINCT value) FILTER (l.day > d.day - 7), count(DISTINCT value) FILTER (l.day > d.day - 30), count(DISTINCT value) FILTER (l.day > d.day - 365)
        FROM days d JOIN log l ON l.table_name = d.table_name AND l.day <= d.day GROUP BY ALL""").fetchall()
    assert len(want) == len(got)
    for i, name in enumerate(["keys_7d", "keys_30d", "keys_365d"]):
        off = [abs(got[w[0], w[1]][name] - w[2 + i]) / max(w[2 + i], 1) for w in want]
        assert sum(o <= 0.05 for o in off) >= 0.95 * len(off)
        assert all(got[w[0], w[1]][name] == 0 for w in want if w[2 + i] == 0)
    again = volumes.rolling_key_estimates(spark, root, str(tmp_path)).collect()
    assert {(r.table_name, r.day): r for r in again} == got
