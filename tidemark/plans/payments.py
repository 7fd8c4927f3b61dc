"""First load of a payment feed that delivers numbers and dates as text, and remarks as raw bytes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz
from tidemark.operators.binding import bind, date_text, decimal_text, integer_text, legacy_text
from tidemark.operators.clean import enforce_reject_limit
from tidemark.plans.runs import CLOCK
from tidemark.sources.tables import ParquetTable, work_root
from tidemark.sources.warehouse import Warehouse

PAYMENT = "db2.payment"


def payment_load(
    spark: SparkSession, root: str, store_root: str | None = None, reject_limit: int | None = None, clock: dt.datetime = CLOCK
) -> DataFrame:
    """Load ``payment_feed`` into the typed table ``payment`` and return it.

    A row with a value that doesn't bind is left out whole; ``payment_rejects``
    gets a row for each such value, with its column and the reason.  Once
    ``reject_limit`` rows are rejected, the load fails and writes nothing.
    """
    base = store_root or work_root(spark)
    feed = Warehouse(spark, root).table("payment_feed")
    bindings = {"amount": decimal_text("amount", 12, 2), "paid_on": date_text("paid_on"), "instalment": integer_text("instalment"), "remark": legacy_text("remark", 60)}
    bound = bind(feed, bindings).checkpoint()
    rejected = bound.where(F.size("_rejects") > 0)
    enforce_reject_limit(PAYMENT, rejected.count(), reject_limit)
    report = rejected.select(F.lit(PAYMENT).alias("table_name"), F.col("payment_id").alias("key_value"), F.inline("_rejects"))
    ParquetTable(spark, f"{base}/payment_rejects").append(report.withColumn("date_created", ntz(clock)))
    payments = ParquetTable(spark, f"{base}/payment")
    payments.replace(bound.where(F.size("_rejects") == 0).drop("_rejects"))
    return payments.read()
