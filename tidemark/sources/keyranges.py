"""A table read in ranges of its integer key, as a batch and as a stream that remembers how far it got.

It suits sources that can answer "rows with a key from a to b" but that Spark
has no reader for.  Subclass it and replace ``key_bounds`` and ``read_range``;
as it stands, it reads Parquet data through pyarrow, where the range is pushed
to the row groups.

    spark.dataSource.register(KeyRangeSource)
    rows = spark.read.format("key_ranges").schema(schema).options(path=path, key="payment_id").load()
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition


class KeyRange(InputPartition):
    """Keys above ``lo`` and up to ``hi``."""

    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class KeyRangeSource(DataSource):
    """Options: ``path``, ``key``, and ``partitions``, into how many ranges a read is split (default 8)."""

    @classmethod
    def name(cls) -> str:
        return "key_ranges"

    def key_bounds(self) -> tuple[int, int] | None:
        """The least and greatest key; None for an empty table."""
        import pyarrow.compute as pc

        keys = self._dataset().to_table(columns=[self.options["key"]])[self.options["key"]]
        found = pc.min_max(keys).as_py()
        return None if found["min"] is None else (found["min"], found["max"])

    def read_range(self, lo: int, hi: int, columns: list[str]) -> Iterator:
        """Arrow record batches of the rows with a key in ``(lo, hi]``."""
        import pyarrow.dataset as ds

        key = ds.field(self.options["key"])
        yield from self._dataset().to_batches(columns=columns, filter=(key > lo) & (key <= hi))

    def _dataset(self):
        import pyarrow.dataset as ds

        return ds.dataset(self.options["path"].removeprefix("file:"), format="parquet")

    def split(self, lo: int, hi: int) -> list[KeyRange]:
        """``(lo, hi]`` in ranges of about equal length."""
        parts = max(1, min(int(self.options.get("partitions", 8)), hi - lo))
        ends = [lo + (hi - lo) * i // parts for i in range(parts + 1)]
        return [KeyRange(a, b) for a, b in zip(ends, ends[1:], strict=False)]

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self, schema.names)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self, schema.names)


class _BatchReader(DataSourceReader):
    def __init__(self, source: KeyRangeSource, columns: list[str]):
        self.source, self.columns = source, columns

    def partitions(self) -> list[KeyRange]:
        bounds = self.source.key_bounds()
        return self.source.split(bounds[0] - 1, bounds[1]) if bounds else [KeyRange(0, 0)]

    def read(self, partition: KeyRange) -> Iterator:
        return self.source.read_range(partition.lo, partition.hi, self.columns)


class _StreamReader(DataSourceStreamReader):
    """Offsets are keys: a batch has the rows above the last key of the one before."""

    def __init__(self, source: KeyRangeSource, columns: list[str]):
        self.source, self.columns = source, columns

    def initialOffset(self) -> dict:
        bounds = self.source.key_bounds()
        return {"key": bounds[0] - 1 if bounds else -(1 << 62)}

    def latestOffset(self) -> dict:
        bounds = self.source.key_bounds()
        return {"key": bounds[1] if bounds else -(1 << 62)}

    def partitions(self, start: dict, end: dict) -> list[KeyRange]:
        return self.source.split(start["key"], end["key"]) if end["key"] > start["key"] else []

    def read(self, partition: KeyRange) -> Iterator:
        return self.source.read_range(partition.lo, partition.hi, self.columns)

    def commit(self, end: dict) -> None:
        pass
