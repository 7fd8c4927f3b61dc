"""Whole-table reads from Parquet warehouses, catalog tables and JDBC databases.

A JDBC read is split into ``partitions`` key ranges between ``bounds`` so that
executors read in parallel; the bounds only set the strides, so callers still
filter on the key range they want, and that filter is pushed to the database.
Parquet and catalog tables are split by Spark into file blocks already.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class JdbcSource:
    """A database reached over JDBC; ``names`` maps spec names to database tables."""

    url: str
    properties: dict = field(default_factory=dict)
    names: dict = field(default_factory=dict)

    def dbtable(self, table: str) -> str:
        return self.names.get(table, table)

    def reader(self, spark: SparkSession):
        r = spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r


@dataclass(frozen=True)
class CatalogSource:
    """Tables registered in the session catalog; ``names`` maps spec names to catalog names."""

    names: dict = field(default_factory=dict)

    def table(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.names.get(table, table))


def jdbc_key_bounds(spark: SparkSession, source: JdbcSource, table: str, key: str) -> tuple:
    """``(min, max)`` of a key, computed by the database, not by reading the table."""
    row = (
        source.reader(spark)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source.dbtable(table)}")
        .load()
        .first()
    )
    return row[0], row[1]


@dataclass(frozen=True)
class JdbcTables:
    """A database's tables as the sync jobs read them: called with a name, and asked for key bounds.

    ``keys`` names each table's key column, by which large reads are split
    into ``partitions`` ranges.
    """

    spark: SparkSession
    source: JdbcSource
    keys: dict = field(default_factory=dict)
    partitions: int = 8

    def __call__(self, table: str) -> DataFrame:
        return table_scan(self.spark, self.source, table, self.keys.get(table), partitions=self.partitions)

    def key_bounds(self, table: str, key: str, version: str | None = None) -> dict:
        """``min_key``, ``max_key`` and ``max_version``, computed by the database."""
        more = f", MAX({version}) AS top" if version else ""
        query = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi{more} FROM {self.source.dbtable(table)}"
        row = self.source.reader(self.spark).option("query", query).load().first()
        return {"min_key": row[0], "max_key": row[1], "max_version": row[2] if version else None}


def table_scan(
    spark: SparkSession,
    source,
    table: str,
    key: str | None = None,
    bounds: tuple | None = None,
    partitions: int | None = None,
    fetch_size: int | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Read all columns of ``table`` with the schema the source declares."""
    if isinstance(source, Warehouse):
        return source.table(table)
    if isinstance(source, CatalogSource):
        return source.table(spark, table)
    if isinstance(source, JdbcSource):
        reader = source.reader(spark).option("dbtable", source.dbtable(table))
        if fetch_size:
            reader = reader.option("fetchsize", str(fetch_size))
        if hint:
            reader = reader.option("hint", hint)
        if key is not None and partitions and partitions > 1:
            lo, hi = bounds if bounds is not None else jdbc_key_bounds(spark, source, table, key)
            if lo is not None and hi is not None and hi > lo:
                reader = (
                    reader.option("partitionColumn", key)
                    .option("lowerBound", str(lo))
                    .option("upperBound", str(hi))
                    .option("numPartitions", str(partitions))
                )
        return reader.load()
    raise TypeError(f"unknown source {source!r}")
