"""Payments held back until the invoice they pay has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.keyranges import KeyRangeSource
from tidemark.sources.tables import work_root
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.jobs import run, source_stream

PAYMENT = "payment_id bigint, invoice_id bigint, amount string, paid_on string"


def payment_stream(spark: SparkSession, path: str) -> DataFrame:
    """The payment feed as a stream in the order of its keys."""
    spark.dataSource.register(KeyRangeSource)
    return spark.readStream.format("key_ranges").schema(PAYMENT).options(path=path, key="payment_id").load()


def payment_batch(spark: SparkSession, path: str) -> DataFrame:
    """The payment feed as a batch, with the rows that the stream gives."""
    spark.dataSource.register(KeyRangeSource)
    return spark.read.format("key_ranges").schema(PAYMENT).options(path=path, key="payment_id").load()


def match_payments(spark: SparkSession, payments: str, invoices: str, store_root: str) -> None:
    """Release to ``released`` each payment whose invoice has arrived; the others wait, however long.

    Both sides are kept as state by invoice, so either may come first.  A
    restart goes on from the checkpoint.
    """
    known = source_stream(spark, invoices).select("invoice_id", "customer_id")
    matched = payment_stream(spark, payments).where("invoice_id is not null").join(known, "invoice_id")
    found = matched.dropDuplicates(["payment_id"]).select("payment_id", "invoice_id", "amount", "paid_on", "customer_id")
    run(found.writeStream.format("parquet").option("path", f"{store_root}/released").option("checkpointLocation", f"{store_root}/_checkpoints/released"))


def stream_payment_match(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """All payments whose invoice exists, with its customer, from both tables read as streams."""
    base, wh = store_root or work_root(spark), Warehouse(spark, root)
    match_payments(spark, wh.path("payment_feed"), wh.path("db2.invoice"), base)
    return spark.read.schema(f"{PAYMENT}, customer_id bigint").parquet(f"{base}/released")
