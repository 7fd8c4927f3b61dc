"""Loading a change set into a destination: append or upsert.

Columns are matched by name.  ``append_load`` never updates: a changed row
becomes another row.  ``merge_load`` upserts on the key: every destination row
with a changed key takes the change's values in all source columns (NULLs
included) and keeps its destination-only columns; changes with no match are
inserted once; nothing is deleted.  The upsert is written as a new table
version, so the destination is replaced atomically.

For JDBC destinations, appends are parallel batched inserts; an upsert writes
the change set in parallel to a staging table and runs one ``MERGE`` in the
destination database.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A change set for an upsert holds a key more than once."""


def align_to(changes: DataFrame, dest_columns: list[tuple[str, str]], fill: dict[str, Column] | None = None) -> DataFrame:
    """``changes`` with the destination's columns, in its order and types.

    Destination columns missing from the change set take ``fill`` or NULL; a
    change column unknown to the destination is an error.
    """
    fill = fill or {}
    names = {n for n, _ in dest_columns}
    unknown = [c for c in changes.columns if c not in names]
    if unknown:
        raise ValueError(f"columns missing in the destination: {unknown}")
    cols = []
    for name, dtype in dest_columns:
        if name in fill:
            cols.append(fill[name].cast(dtype).alias(name))
        elif name in changes.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return changes.select(*cols)


def _schema_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def append_load(changes: DataFrame, dest, fill: dict[str, Column] | None = None, single_file: bool = False) -> int:
    """Append ``changes`` to a destination table by column name; returns the row count.

    The count is observed while writing, so the change set is not read twice.
    """
    if dest.exists():
        aligned = align_to(changes, _schema_pairs(dest.read()), fill)
    else:
        extra = [v.alias(k) for k, v in (fill or {}).items() if k not in changes.columns]
        aligned = changes.select("*", *extra)
    obs = Observation("append_load")
    dest.append(aligned.observe(obs, F.count(F.lit(1)).alias("n")), single_file=single_file)
    return int(obs.get["n"])


def ensure_unique_keys(changes: DataFrame, key: str) -> int:
    """Refuse a change set that holds a key twice; returns its number of rows."""
    sizes = changes.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.sum("n").alias("rows"), F.max(F.struct("n", key)).alias("most")).first()
    if found["rows"] and found["most"]["n"] > 1:
        raise DuplicateKeyError(f"change set repeats key {key}={found['most'][key]!r}")
    return int(found["rows"] or 0)


def merged_rows(dest_rows: DataFrame, changes: DataFrame, key: str, fill: dict[str, Column] | None = None) -> DataFrame:
    """Destination rows after upserting ``changes`` on ``key`` (no uniqueness check).

    The destination is left-joined with the changes, and changes whose keys
    are not among the matched ones are added.  Both joins have the change set
    or a part of it on the right, so a small one is broadcast and the
    destination isn't shuffled.
    """
    dest_cols = _schema_pairs(dest_rows)
    fresh = inserted_rows(dest_rows, changes, key, fill)
    c = changes.select(*[F.col(n).alias(f"_new_{n}") for n in changes.columns])
    joined = dest_rows.join(c, F.col(key) == F.col(f"_new_{key}"), "left")
    hit = F.col(f"_new_{key}").isNotNull()
    out = [
        (F.when(hit, F.col(f"_new_{n}")).otherwise(F.col(n)) if n in changes.columns else F.col(n)).cast(t).alias(n)
        for n, t in dest_cols
    ]
    return joined.select(*out).unionByName(fresh)


def inserted_rows(dest_rows: DataFrame, changes: DataFrame, key: str, fill: dict[str, Column] | None = None) -> DataFrame:
    """Changes whose key the destination doesn't have, in the destination's columns."""
    matched = dest_rows.join(changes.select(key), key, "left_semi").select(key).distinct()
    return align_to(changes.join(matched, key, "left_anti"), _schema_pairs(dest_rows), fill)


def merge_load(changes: DataFrame, dest, key: str, fill: dict[str, Column] | None = None) -> int:
    """Upsert ``changes`` into ``dest`` on ``key`` and publish the new version.

    ``fill`` gives values for destination-only columns of inserted rows (for
    example the load time).  Returns the number of changes applied.  ``changes``
    is read more than once, so it should be stored rather than computed.  A
    database merges on its own side; a catalog table whose format supports
    row-level operations is merged in place (``DataFrame.mergeInto``),
    rewriting only the files that hold matched keys; a bucketed
    ``ParquetTable`` rewrites only the buckets the changes fall in; other
    destinations are rewritten as a new version.  An empty destination is
    written directly.
    """
    n = ensure_unique_keys(changes, key)
    if isinstance(dest, JdbcDestination):
        return dest.merge(changes.sparkSession, changes, key, fill)
    if getattr(dest, "row_level", False):
        merge_in_place(changes, dest.name, key, fill)
        return n
    if not n:
        return 0
    current = dest.read()
    if current.isEmpty():
        dest.replace(align_to(changes, _schema_pairs(current), fill))
    elif getattr(dest, "bucketed", False):
        # Only the buckets holding changed keys are read and rewritten.
        touched = dest.bucket_values(changes)
        dest.replace_buckets(merged_rows(dest.read(touched), changes, key, fill), touched)
    else:
        dest.replace(merged_rows(current, changes, key, fill))
    return n


def merge_in_place(changes: DataFrame, table: str, key: str, fill: dict[str, Column] | None = None) -> None:
    """``MERGE`` into a row-level catalog table: matched rows take every change
    column (NULLs included), unmatched changes are inserted with ``fill``."""
    fill = fill or {}
    src = changes.alias("src")
    cols = changes.columns
    update = {c: F.col(f"src.{c}") for c in cols if c != key}
    insert = {c: F.col(f"src.{c}") for c in cols}
    insert.update({k: v for k, v in fill.items() if k not in insert})
    writer = src.mergeInto(table, F.col(f"{table}.{key}") == F.col(f"src.{key}"))
    if update:
        writer = writer.whenMatched().update(update)
    writer.whenNotMatched().insert(insert).merge()


def merge_statement(table: str, staging: str, key: str, columns: list[str], insert_only: tuple[str, ...] = ()) -> str:
    """Portable ``MERGE`` of a staging table into ``table`` on ``key``.

    Matched rows take every staged column but those of ``insert_only``; a
    key-only table only inserts.
    """
    others = [c for c in columns if c != key and c not in insert_only]
    update = f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in others)} " if others else ""
    return (
        f"MERGE INTO {table} t USING {staging} s ON (t.{key} = s.{key}) "
        + update
        + f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join('s.' + c for c in columns)})"
    )


@dataclass(frozen=True)
class JdbcDestination:
    """A destination table in a database reached over JDBC; it must exist before a load."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000
    isolation_level: str = "READ_COMMITTED"

    def _writer(self, df: DataFrame, table: str, mode: str):
        w = df.write.format("jdbc").option("url", self.url).option("dbtable", table).mode(mode)
        w = w.option("batchsize", str(self.batch_size)).option("isolationLevel", self.isolation_level)
        for k, v in self.properties.items():
            w = w.option(k, v)
        return w

    def exists(self) -> bool:
        """Always true: databases own their tables' definitions, and a load into none fails there."""
        return True

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        r = (spark or SparkSession.active()).read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r.load()

    def append(self, changes: DataFrame, single_file: bool = False) -> None:
        """Parallel batched inserts; with ``single_file``, all through one connection, as one transaction."""
        self._writer(changes.coalesce(1) if single_file else changes, self.table, "append").save()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements on one connection of the Spark driver."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            for sql in statements:
                conn.createStatement().executeUpdate(sql)
            if not conn.getAutoCommit():
                conn.commit()
        finally:
            conn.close()

    def merge(self, spark: SparkSession, changes: DataFrame, key: str, fill: dict[str, Column] | None = None) -> int:
        """Stage in parallel, then one ``MERGE`` executed by the database.

        The staging table is this run's own and is dropped in any case.
        """
        n = ensure_unique_keys(changes, key)
        added = {k: v for k, v in (fill or {}).items() if k not in changes.columns}
        rows = changes.withColumns(added) if added else changes
        staging = f"{self.table}_merge_{uuid.uuid4().hex[:12]}"
        try:
            self._writer(rows, staging, "errorifexists").save()
            self.execute(spark, merge_statement(self.table, staging, key, rows.columns, tuple(added)))
        except Exception:
            # The staging table may not exist yet; the first error is the one to report.
            with suppress(Exception):
                self.execute(spark, f"DROP TABLE {staging}")
            raise
        self.execute(spark, f"DROP TABLE {staging}")
        return n
