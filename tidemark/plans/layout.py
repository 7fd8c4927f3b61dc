"""Clustered files: a table rewritten so that a filter on either of two columns skips most of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import ParquetTable

#: The curve runs through a square of 2**6 by 2**6 cells.
ORDER = 6


def hilbert_cells(order: int) -> list[tuple[int, int]]:
    """The cells of a square of ``2**order`` in the order in which a Hilbert curve visits them."""
    cells = [(0, 0)]
    for side in (1 << i for i in range(order)):
        cells = (
            [(y, x) for x, y in cells] + [(x, y + side) for x, y in cells]
            + [(x + side, y + side) for x, y in cells] + [(2 * side - 1 - y, side - 1 - x) for x, y in cells]
        )
    return cells


def _cell(column: str, bounds: list) -> Column:
    """How many of the sorted ``bounds`` a value is above; NULL counts as lowest."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: F.col(column) > b)), F.lit(0)) if bounds else F.lit(0)


def clustered(rows: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``rows`` in ``files`` partitions of about equal size, each with few values of both columns.

    Both columns are cut into stretches of equal row counts, which span a
    square.  Rows follow a Hilbert curve through it, on which neighbours are
    close in both columns.  Rows of one cell are ordered by the columns, so a
    value with very many rows is spread over several partitions.
    """
    size = 1 << ORDER
    shares = [i / size for i in range(1, size)]
    days = F.unix_date if rows.schema[second].dataType.simpleString() == "date" else (lambda c: F.col(c))
    plain = rows.select(F.col(first).alias("x"), days(second).alias("y"))
    cuts = plain.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in "xy"]).first()
    curve = rows.sparkSession.createDataFrame([(x, y, i) for i, (x, y) in enumerate(hilbert_cells(ORDER))], "_x int, _y int, _place int")
    placed = rows.withColumn("_y_value", days(second)).withColumn("_x", _cell(first, sorted(set(cuts["x"] or [])))).withColumn("_y", _cell("_y_value", sorted(set(cuts["y"] or []))))
    placed = placed.join(F.broadcast(curve), ["_x", "_y"])
    return placed.repartitionByRange(files, "_place", second, first).select(*rows.columns)


def landing_layout(spark: SparkSession, store_root: str, files: int = 64) -> DataFrame:
    """Rewrite ``invoice_landing`` into at most ``files`` files clustered by customer and date.

    Returns each file's rows and its least and greatest customer and date.
    """
    landing = ParquetTable(spark, f"{store_root.rstrip('/')}/invoice_landing")
    landing.replace(clustered(landing.read(), "customer_id", "invoice_date", files))
    ends = [f(c).alias(f"{n}_{c}") for c in ("customer_id", "invoice_date") for n, f in (("min", F.min), ("max", F.max))]
    found = landing.read().groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("n_rows"), *ends)
    return found.withColumn("file_no", F.row_number().over(Window.orderBy("path"))).select("file_no", "n_rows", *[f"{n}_{c}" for c in ("customer_id", "invoice_date") for n in ("min", "max")])
