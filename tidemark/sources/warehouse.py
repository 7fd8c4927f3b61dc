"""Locating source, destination and state tables.

A ``Warehouse`` is a folder holding one Parquet dataset per table, stored as
``<root>/<name>.parquet`` (a file or a folder) or as ``<root>/<name>/``.  Source tables are named in
the specifications with a schema qualifier (``db1.person``); the warehouse
stores them under the bare table name, so the qualifier is dropped when the
physical table is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bare_name(qualified: str) -> str:
    """``db1.person`` -> ``person``: the part after the first qualifier."""
    return qualified.split(".", 1)[1] if "." in qualified else qualified


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, names: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = dict(names or {})
        self._folders: dict[str, bool] = {}
        # Schemas are inferred once per table and warehouse object; files are
        # still listed on every read, so new source rows are always seen.
        self._schemas: dict[str, object] = {}

    def path(self, name: str) -> str:
        physical = self.names.get(name, bare_name(name))
        candidate = f"{self.root}/{physical}.parquet"
        if physical not in self._folders:
            from tidemark.sources.tables import _Fs

            fs = _Fs(self.spark, self.root)
            self._folders[physical] = not fs.exists(candidate) and fs.exists(f"{self.root}/{physical}")
        return f"{self.root}/{physical}" if self._folders[physical] else candidate

    def exists(self, name: str) -> bool:
        from tidemark.sources.tables import _Fs

        return _Fs(self.spark, self.root).exists(self.path(name))

    def table(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = self._schemas.get(path)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(path)
        df = self.spark.read.parquet(path)
        self._schemas[path] = df.schema
        return df

    def key_bounds(self, name: str, key: str, version: str | None = None) -> dict:
        """``min_key``, ``max_key`` and ``max_version``, from footer statistics where possible."""
        from tidemark.sources.footers import column_extremes

        maxes = (key, version) if version else (key,)
        got = column_extremes(self.spark, self.path(name), self.table(name), mins=(key,), maxes=maxes)
        return {
            "min_key": got[f"min_{key}"],
            "max_key": got[f"max_{key}"],
            "max_version": got[f"max_{version}"] if version else None,
        }

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)
