"""Column cleaning before a load: repair text, fit widths, quarantine unfit rows.

Text columns that the source returned as raw bytes are repaired and fitted to
their declared byte width (see ``tidemark.functions.text``).  A row is then
rejected when a text value is still wider than its column, or when a value
cannot be bound to the destination type.  Rejected rows go to a quarantine
table with their reason; a load whose rejects reach the limit fails before
anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.functions.text import fit_text_width, is_readable, repair_text

TEXT_TYPES = ("VARCHAR", "VARCHAR2", "CHAR", "NVARCHAR2", "NCHAR", "TEXT", "STRING")


class RejectLimitExceeded(RuntimeError):
    """Raised when a load's rejected rows reach the configured limit."""

    def __init__(self, table: str, n_rejected: int, limit: int):
        super().__init__(f"{table}: {n_rejected} rejected rows reach the limit of {limit}")
        self.table, self.n_rejected, self.limit = table, n_rejected, limit


@dataclass(frozen=True)
class ColumnDef:
    column_name: str
    ordinal: int
    data_type: str
    byte_width: int | None
    is_nullable: bool


def catalog_columns(source_columns: DataFrame, table: str) -> list[ColumnDef]:
    """Declared columns of one source table, in ordinal order.

    The catalog has one row per source column, so it is read on the driver.
    Repeated catalog rows (copies) collapse to one.
    """
    first: dict = {}
    for r in source_columns.where(F.col("table_name") == table).collect():
        first.setdefault(r["column_name"], r)
    rows = sorted(first.values(), key=lambda r: (r["ordinal"] is not None, r["ordinal"] or 0))
    return [
        ColumnDef(r["column_name"], r["ordinal"], r["data_type"], r["byte_width"], r["is_nullable"])
        for r in rows
    ]


def text_widths(columns: list[ColumnDef]) -> dict[str, int]:
    return {c.column_name: c.byte_width for c in columns if c.byte_width is not None}


def fit_columns(df: DataFrame, widths: dict[str, int], only_repaired: bool = True, charset: str = "UTF-8") -> DataFrame:
    """Raw (binary) text columns become text fitted to their width; string
    columns pass unchanged, since they were readable."""
    out = []
    for field in df.schema.fields:
        c = field.name
        if c in widths and isinstance(field.dataType, BinaryType):
            out.append(fit_text_width(F.col(c), widths[c], only_repaired, charset).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def reject_reason(df: DataFrame, columns: list[ColumnDef], target_types: dict[str, str] | None = None):
    """A struct ``(column_name, byte_length, byte_width)`` for the failing column
    with the lowest ordinal, NULL for a row that fits."""
    checks = []
    for c in columns:
        if c.column_name not in df.columns:
            continue
        col = F.col(c.column_name)
        if c.byte_width is not None:
            length = F.octet_length(col)
            checks.append(
                F.when(
                    length > F.lit(c.byte_width),
                    F.struct(
                        F.lit(c.column_name).alias("column_name"),
                        length.cast("int").alias("byte_length"),
                        F.lit(c.byte_width).cast("int").alias("byte_width"),
                    ),
                )
            )
        if target_types and c.column_name in target_types:
            checks.append(
                F.when(
                    col.isNotNull() & col.try_cast(target_types[c.column_name]).isNull(),
                    F.struct(
                        F.lit(c.column_name).alias("column_name"),
                        F.lit(None).cast("int").alias("byte_length"),
                        F.lit(None).cast("int").alias("byte_width"),
                    ),
                )
            )
    if not checks:
        return F.lit(None)
    return F.coalesce(*checks) if len(checks) > 1 else checks[0]


def reject_rows(df: DataFrame, columns: list[ColumnDef], target_types: dict[str, str] | None = None):
    """Split ``df`` into ``(good, rejected)``.

    ``rejected`` has the row's columns plus ``_reject`` (the reason struct);
    the caller quarantines it and counts it against the limit before loading.
    """
    flagged = df.withColumn("_reject", reject_reason(df, columns, target_types))
    good = flagged.where(F.col("_reject").isNull()).drop("_reject")
    rejected = flagged.where(F.col("_reject").isNotNull())
    return good, rejected


def quarantine_rows(rejected: DataFrame, key: str) -> DataFrame:
    """The quarantine table's rows: key and reason of each rejected row."""
    return rejected.select(
        key, "_reject.column_name", "_reject.byte_length", "_reject.byte_width"
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Per table, failing column and run: how many rows were quarantined and how wide they were.

    Reads a sync's quarantine table (``table_name``, ``key_value``,
    ``column_name``, ``byte_length``, ``byte_width``, ``date_created``,
    ``run_id``).  ``n_keys`` counts distinct keys, so a replayed run's
    repeated rejects count once there; ``max_excess_bytes`` is how far the
    widest value overshoots its column.  One partial aggregate per task, then
    one shuffle on the group columns.
    """
    return quarantine.groupBy("table_name", "column_name", "run_id").agg(
        F.min("date_created").alias("quarantined_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("key_value").alias("n_keys"),
        F.min("byte_length").alias("min_byte_length"),
        F.max("byte_length").alias("max_byte_length"),
        F.max("byte_width").alias("byte_width"),
        F.max(F.col("byte_length") - F.col("byte_width")).alias("max_excess_bytes"),
    )


def enforce_reject_limit(table: str, n_rejected: int, limit: int | None) -> None:
    """Fail the load when the reject count reaches ``limit`` (so ``limit - 1`` are tolerated)."""
    if limit is not None and n_rejected >= limit:
        raise RejectLimitExceeded(table, n_rejected, limit)


def text_repair_summary(df: DataFrame, table: str, columns: list[ColumnDef]) -> DataFrame:
    """Per text column: rows, NULLs, repaired, shortened, nulled and over-width counts.

    One scan and one global aggregate; the result is one row per text column.
    """
    text_cols = [c for c in columns if c.byte_width is not None and c.column_name in df.columns]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in text_cols:
        name = c.column_name
        col = F.col(name)
        raw_binary = isinstance(df.schema[name].dataType, BinaryType)
        if raw_binary:
            repaired_flag = col.isNotNull() & ~is_readable(col)
            repaired = repair_text(col)
            fitted = fit_text_width(col, c.byte_width)
        else:
            repaired_flag = F.lit(False)
            repaired = col
            fitted = col
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"{name}__null"),
            F.count(F.when(repaired_flag, 1)).alias(f"{name}__repaired"),
            F.count(F.when(repaired_flag & fitted.isNotNull() & (fitted != repaired), 1)).alias(f"{name}__shortened"),
            F.count(F.when(repaired_flag & fitted.isNull(), 1)).alias(f"{name}__nulled"),
            F.count(F.when(fitted.isNotNull() & (F.octet_length(fitted) > c.byte_width), 1)).alias(f"{name}__over"),
        ]
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.column_name).alias("column_name"),
            F.col(f"{c.column_name}__null").alias("n_null"),
            F.col(f"{c.column_name}__repaired").alias("n_repaired"),
            F.col(f"{c.column_name}__shortened").alias("n_shortened"),
            F.col(f"{c.column_name}__nulled").alias("n_nulled"),
            F.col(f"{c.column_name}__over").alias("n_over_width"),
        )
        for c in text_cols
    ]
    return totals.select(F.col("n_rows"), F.explode(F.array(*rows)).alias("c")).select(
        F.lit(table).alias("table_name"),
        "c.column_name",
        "n_rows",
        "c.n_null",
        "c.n_repaired",
        "c.n_shortened",
        "c.n_nulled",
        "c.n_over_width",
    )
