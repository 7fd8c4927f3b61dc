"""Structured Streaming forms of landing, compaction and monitoring.

Every stream keeps a checkpoint, so a restart resumes from the last committed
micro-batch without losing or repeating rows.  Sinks are either Spark's
exactly-once file sink, or a ``foreachBatch`` whose write is idempotent for a
given batch id (it overwrites the batch's own output, or merges with a
function that gives the same table when applied twice), so a batch replayed
after a failure changes nothing.

``run`` drives a stream until the available input is consumed
(``availableNow``), which is how scheduled incremental jobs run streams; a
continuously running deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.compact import latest_per_key
from tidemark.sources.tables import ParquetTable, _Fs, key_range_bucket, work_root
from tidemark.sources.warehouse import Warehouse


def source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of its files, with its schema.

    A table stored as a single file is streamed from its folder, restricted
    to that file's name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs = _Fs(spark, path)
    if fs.fs.isFile(fs.path(path)):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def hour_of(column: str):
    """The zone-less hour a TIMESTAMP_NTZ value falls in (no time zone involved)."""
    c = F.col(column)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def run(writer, trigger: dict | None = None) -> None:
    """Start a configured ``DataStreamWriter`` and wait until it has consumed its input."""
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def _upsert_latest(table: ParquetTable, keys: list[str], order: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging a batch into a latest-per-key table.

    Taking the latest row of (current table + batch) is idempotent, so a
    replayed batch leaves the table as it was; an older row arriving late
    never replaces a newer one.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(batch, keys, order)
        if not table.exists():
            table.replace(winners)
        elif table.bucketed:
            # Only the buckets this batch touches are read and rewritten.
            winners = winners.checkpoint(eager=True)
            touched = table.bucket_values(winners)
            if touched:
                merged = latest_per_key(table.read(touched).unionByName(winners), keys, order)
                table.replace_buckets(merged, touched)
        else:
            table.replace(latest_per_key(table.read().unionByName(winners), keys, order))

    return merge


def invoice_append(spark: SparkSession, source_path: str, landing_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append newly arriving invoice rows to a landing folder (exactly-once file sink)."""
    stream = source_stream(spark, source_path)
    run(stream.writeStream.format("parquet").option("path", landing_dir).option("checkpointLocation", checkpoint), trigger)


def current_table(
    spark: SparkSession,
    source_path: str,
    table: ParquetTable,
    keys: list[str],
    order: list[str],
    checkpoint: str,
    trigger: dict | None = None,
    columns: list[str] | None = None,
) -> None:
    """Keep ``table`` at the latest row per key of a stream of versions, with all columns or those given."""
    stream = source_stream(spark, source_path).select(*columns or ["*"])
    run(stream.writeStream.foreachBatch(_upsert_latest(table, keys, order)).option("checkpointLocation", checkpoint), trigger)


def audit_hourly_partials(spark: SparkSession, source_path: str, partials_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Per micro-batch, audit rows counted per (table, hour, key), stored under the batch id.

    Rows are never dropped for arriving late: there is no watermark, and each
    batch's counts are kept whatever hours they fall in.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("table_name", hour_of("date_created").alias("hour"), "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite")
            .parquet(f"{partials_dir}/batch_id={batch_id}")
        )

    stream = source_stream(spark, source_path)
    run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def audit_hourly_view(spark: SparkSession, partials_dir: str) -> DataFrame:
    """The hourly report over all batches so far: rows and distinct keys per table and hour."""
    partials = spark.read.parquet(partials_dir)
    per_key = partials.groupBy("table_name", "hour", "value").agg(F.sum("n").alias("n"))
    return per_key.groupBy("table_name", "hour").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")
    )


def related_parents(
    spark: SparkSession,
    source_path: str,
    parents: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    fk: str = "customer_id",
    key: str = "person_id",
    trigger: dict | None = None,
) -> None:
    """Mark each parent referenced by a streamed child row, with the first time it was marked.

    Each micro-batch is first reduced to one row per referenced parent, so a
    parent with very many children travels once per task; then it keeps the
    parents that exist and is merged into the marks table.  With a bucketed
    table, only the buckets of the batch's parents are read and written.
    Merging a batch again changes nothing.
    """
    stream = source_stream(spark, source_path).where(F.col(fk).isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(F.col(fk).alias(key)).agg(F.min("date_created").alias("first_marked_at"))
        rows = first.join(parents.select(key), key, "left_semi").checkpoint()
        if not table.exists():
            table.replace(rows)
            return
        touched = table.bucket_values(rows) if table.bucketed else None
        both = table.read(touched).unionByName(rows).groupBy(key).agg(F.min("first_marked_at").alias("first_marked_at"))
        if table.bucketed:
            table.replace_buckets(both, touched)
        else:
            table.replace(both)

    run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger)


# --- jobs over a warehouse ------------------------------------------------------------------


def _root_dirs(spark: SparkSession, store_root: str | None) -> str:
    return store_root or work_root(spark)


def stream_invoice_append(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stream the invoice table into a landing folder; returns the landing folder's rows."""
    base = _root_dirs(spark, store_root)
    landing = f"{base}/invoice_stream_landing"
    invoice_append(spark, Warehouse(spark, root).path("db2.invoice"), landing, f"{base}/_checkpoints/invoice_append")
    return spark.read.parquet(landing)


def stream_keylog_current(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Maintain the current cursor table from the watermark history read as a stream."""
    base = _root_dirs(spark, store_root)
    table = ParquetTable(spark, f"{base}/keylog_current")
    current_table(
        spark, Warehouse(spark, root).path("keylog"), table, ["table_name", "name"], ["date_created", "run_id"],
        f"{base}/_checkpoints/keylog_current",
    )
    return table.read()


def stream_landing_upsert(spark: SparkSession, root: str, store_root: str | None = None, span: int = 1_000_000) -> DataFrame:
    """Maintain the current image of each invoice from the landing table read as a stream.

    The current table is bucketed by invoice key range (``span`` keys per
    bucket), so each micro-batch rewrites only the ranges it touches.
    """
    base = _root_dirs(spark, store_root)
    table = ParquetTable(spark, f"{base}/invoice_current", key_range_bucket("invoice_id", span))
    current_table(
        spark, Warehouse(spark, root).path("invoice_landing"), table, ["invoice_id"], ["run_id", "loaded_at"],
        f"{base}/_checkpoints/invoice_current",
    )
    return table.read()


def stream_audit_hourly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Hourly audited rows and distinct keys per table, from the audit log read as a stream."""
    base = _root_dirs(spark, store_root)
    partials = f"{base}/audit_hourly_partials"
    audit_hourly_partials(spark, Warehouse(spark, root).path("auditlog"), partials, f"{base}/_checkpoints/audit_hourly")
    return audit_hourly_view(spark, partials)


def stream_related_parents(spark: SparkSession, root: str, store_root: str | None = None, span: int = 1_000_000) -> DataFrame:
    """Persons to re-sync because a streamed invoice references them, with the first mark time."""
    base = _root_dirs(spark, store_root)
    wh = Warehouse(spark, root)
    table = ParquetTable(spark, f"{base}/related_parents", key_range_bucket("person_id", span))
    related_parents(spark, wh.path("db2.invoice"), wh.table("db1.person"), table, f"{base}/_checkpoints/related_parents")
    if not table.exists():
        return spark.createDataFrame([], "person_id bigint, first_marked_at timestamp_ntz")
    return table.read()


def customer_totals(current: DataFrame) -> DataFrame:
    """Invoices and their total amount per customer and currency, from each invoice's current version."""
    own = current.where("customer_id is not null").groupBy("customer_id", "currency")
    return own.agg(F.count("*").alias("n_invoices"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


def stream_customer_totals(
    spark: SparkSession, root: str, store_root: str | None = None, span: int = 1_000_000, trigger: dict | None = None
) -> DataFrame:
    """Invoice totals per customer from the landing table read as a stream.

    The stream keeps each invoice's current version, and totals are taken from
    those: a newer version replaces what the older one added, whatever it
    changed, and a replayed or late one changes nothing.
    """
    base = _root_dirs(spark, store_root)
    table = ParquetTable(spark, f"{base}/invoice_amounts", key_range_bucket("invoice_id", span))
    order = ["run_id", "loaded_at", "amount", "customer_id", "currency"]
    current_table(
        spark, Warehouse(spark, root).path("invoice_landing"), table, ["invoice_id"], order,
        f"{base}/_checkpoints/invoice_amounts", trigger, columns=["invoice_id", *order],
    )
    if not table.exists():
        return spark.createDataFrame([], "customer_id bigint, currency string, n_invoices bigint, total_amount decimal(28,2)")
    return customer_totals(table.read())
