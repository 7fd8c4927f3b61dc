"""Reading by key ranges: the same rows as a batch and as a stream that is stopped in between."""

from tidemark.streaming.payments import match_payments, payment_batch

FEED = "payment_id long, invoice_id long, amount string, paid_on string, note string"


def test_payments_wait_for_their_invoices(spark, tmp_path):
    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/{name}")

    def released():
        match_payments(spark, f"{tmp_path}/feed", f"{tmp_path}/invoice", str(tmp_path))
        return sorted((r.payment_id, r.customer_id) for r in spark.read.parquet(f"{tmp_path}/released").collect())

    invoices = "invoice_id long, customer_id long"
    arrive("feed", [(i, i % 10, "1", None, "x") for i in range(1, 40, 2)] + [(100, None, "1", None, "x")], FEED)
    arrive("invoice", [(1, 7), (3, None)], invoices)
    first = [(i, 7 if i % 10 == 1 else None) for i in range(1, 40, 2) if i % 10 in (1, 3)]
    assert released() == first == released()
    arrive("invoice", [(5, 8)], invoices)
    arrive("feed", [(102, 3, "x", "y", "x"), (104, 6, "x", "y", "x")], FEED)
    assert released() == sorted(first + [(i, 8) for i in (5, 15, 25, 35)] + [(102, None)])
    batch = payment_batch(spark, f"{tmp_path}/feed")
    assert batch.columns == ["payment_id", "invoice_id", "amount", "paid_on"]
    assert sorted(r.payment_id for r in batch.collect()) == [*range(1, 40, 2), 100, 102, 104]
    assert batch.rdd.getNumPartitions() == 8


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], FEED).write.parquet(f"{tmp_path}/feed")
    assert payment_batch(spark, f"{tmp_path}/feed").count() == 0
