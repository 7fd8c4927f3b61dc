"""Writable tables: a versioned Parquet folder, or a catalog table.

``ParquetTable`` keeps each full version of a table in its own folder and
publishes a version with a commit marker, a small file naming that folder,
moved into place with one rename.  Readers always see one complete version;
a version that is being written is invisible until its marker exists.  Every
write attempt uses a folder of its own, so an attempt that failed part-way
never blocks the next one.  Appends add files to the current version
(Spark's output committer makes each append appear at job commit); replacing
writes a new version from a plan that may read the current one, so no path
is ever overwritten while it is being read.  Old versions are kept for
readers still using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_range_bucket(key: str, span: int) -> Column:
    """Bucket of an integer key: ``key div span`` (exact integer division for any bigint)."""
    return F.expr(f"`{key}` div {int(span)}")


class _Fs:
    """The Hadoop file system holding a path (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, tmp: str, final: str) -> bool:
        """Move ``tmp`` to ``final`` unless ``final`` exists; False when another writer won.

        The file system itself refuses to overwrite.  Object stores without an
        atomic rename can't promise that, so there a table needs one writer.
        """
        hadoop = self._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf())
        never = self._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(self.path(tmp), self.path(final), never)
        except Exception:
            if self.exists(final):
                return False
            raise
        return True

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))


# Schemas of table versions already read, keyed by path, version and folders.
_SCHEMAS: dict[tuple, object] = {}


class ParquetTable:
    """A versioned Parquet table; optionally bucketed so upserts rewrite only touched buckets.

    A version's commit marker is a manifest: one line per data folder, each
    line ``<bucket>\t<folder>`` (an empty bucket for an unbucketed table).
    With ``bucket`` (a column expression over the table's columns, such as
    ``key_range_bucket(key, span)`` or ``pmod(xxhash64(key), n)``), every
    write is rebalanced and partitioned by bucket, and ``replace_buckets`` publishes a version in
    which only the written buckets point at new folders; all other buckets
    keep their files.  The same expression must be used for every write.
    """

    BUCKET = "tidemark_bucket"

    def __init__(self, spark: SparkSession, path: str, bucket: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket = bucket
        self._fs = _Fs(spark, self.path)

    def __repr__(self) -> str:
        return f"ParquetTable({self.path!r})"

    @property
    def bucketed(self) -> bool:
        return self.bucket is not None

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def version(self) -> int | None:
        names = [n for n in self._fs.list_names(self._commits) if n.isdigit()]
        return max(int(n) for n in names) if names else None

    def _manifest(self, version: int) -> list[tuple[str, str]]:
        text = self._fs.read_text(f"{self._commits}/{version:08d}")
        out = []
        for line in text.splitlines():
            if not line.strip():
                continue
            bucket, _, folder = line.rpartition("\t")
            out.append((bucket, folder.strip()))
        return out

    def _folders(self, version: int, buckets: set[str] | None = None) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for b, folder in self._manifest(version)
            if buckets is None or b == "" or b in buckets
        ]

    def _folder(self, version: int) -> str:
        """The single data folder of an unbucketed version."""
        folders = self._folders(version)
        if len(folders) != 1:
            raise ValueError(f"{self.path} version {version} has {len(folders)} folders")
        return folders[0]

    def exists(self) -> bool:
        return self.version() is not None

    def column_max(self, column: str):
        """Largest value of an integer column, from footer statistics where possible."""
        from tidemark.sources.footers import column_extremes

        v = self.version()
        if v is None:
            return None
        return column_extremes(self.spark, self._folders(v), self.read(), maxes=(column,))[f"max_{column}"]

    def read(self, buckets: set[str] | None = None) -> DataFrame:
        """The current version; with ``buckets``, only the rows of those buckets."""
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"{self.path} has no committed version")
        # A version's schema never changes (appends are aligned to it), and its
        # folder names are unique per write attempt, so the schema inferred
        # once is reused for every later read of that version.
        version_key = (self.path, v, tuple(self._folders(v)))
        schema = _SCHEMAS.get(version_key)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(*self._folders(v, buckets))
        if schema is None:
            if len(_SCHEMAS) >= 1024:
                _SCHEMAS.pop(next(iter(_SCHEMAS)))
            _SCHEMAS[version_key] = df.schema
        return df

    def bucket_values(self, df: DataFrame) -> set[str]:
        """The buckets the rows of ``df`` fall in (a set bounded by the bucketing)."""
        return {str(r[0]) for r in df.select(self.bucket.alias(self.BUCKET)).distinct().collect()}

    def _write(self, df: DataFrame, single_file: bool) -> tuple[str, list[tuple[str, str]]]:
        attempt = uuid.uuid4().hex
        folder = f"v{(self.version() or 0) + 1:08d}-{attempt}"
        out = df.coalesce(1) if single_file else df
        if not self.bucketed:
            out.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            return attempt, [("", folder)]
        # Every bucketed version keeps an empty schema folder, so a table
        # whose buckets are all empty can still be read.
        self.spark.createDataFrame([], df.schema).write.mode("errorifexists").parquet(f"{self.path}/{folder}/schema")
        # Rebalancing by bucket sends each bucket to few tasks (adaptive
        # execution splits a large bucket and merges small ones), so a write
        # makes about one file per bucket rather than one per task and bucket.
        rows = out.withColumn(self.BUCKET, self.bucket)
        if not single_file:
            rows = rows.hint("rebalance", self.BUCKET)
        rows.write.partitionBy(self.BUCKET).mode("errorifexists").parquet(f"{self.path}/{folder}/data")
        entries = [("", f"{folder}/schema")]
        prefix = f"{self.BUCKET}="
        for name in self._fs.list_names(f"{self.path}/{folder}/data"):
            if name.startswith(prefix):
                entries.append((name[len(prefix):], f"{folder}/data/{name}"))
        return attempt, entries

    def _publish(self, attempt: str, entries: list[tuple[str, str]]) -> int:
        v = (self.version() or 0) + 1
        self._fs.mkdirs(self._commits)
        tmp = f"{self._commits}/_pending-{attempt}"
        self._fs.write_text(tmp, "".join(f"{b}\t{f}\n" for b, f in entries))
        if not self._fs.publish(tmp, f"{self._commits}/{v:08d}"):
            raise RuntimeError(f"{self.path}: version {v} was committed by another writer")
        return v

    def replace(self, df: DataFrame, single_file: bool = False) -> int:
        """Write ``df`` as the next version and publish it; returns the version."""
        attempt, entries = self._write(df, single_file)
        return self._publish(attempt, entries)

    create = replace

    def replace_buckets(self, df: DataFrame, buckets: set[str]) -> int:
        """Publish a version where ``buckets`` hold exactly the rows of ``df``.

        ``df`` must hold only rows of those buckets; every other bucket keeps
        its current files.
        """
        if not self.bucketed:
            raise ValueError(f"{self.path} is not bucketed")
        current = self._manifest(self.version()) if self.exists() else []
        attempt, written = self._write(df, False)
        kept = [(b, f) for b, f in current if b != "" and b not in buckets]
        return self._publish(attempt, written + kept)

    def append(self, df: DataFrame, single_file: bool = False) -> None:
        """Add ``df`` to the table (creating it if needed).

        An unbucketed table receives new files in its current version
        (Spark's committer makes them appear at job commit; with
        ``single_file`` the rows land in one file).  A bucketed table
        publishes a version that adds the new bucket folders.
        """
        if not self.exists():
            self.replace(df, single_file)
            return
        if self.bucketed:
            attempt, written = self._write(df, single_file)
            # Only the empty schema folder is replaced; rows written before the
            # table had buckets stay in their own folder.
            current = [(b, f) for b, f in self._manifest(self.version()) if b != "" or not f.endswith("/schema")]
            self._publish(attempt, written + current)
            return
        out = df.coalesce(1) if single_file else df
        out.write.mode("append").parquet(self._folder(self.version()))


class CatalogTable:
    """A table in the session catalog, written through the DataFrameWriterV2 API.

    ``row_level`` marks a table whose format supports ``MERGE`` (for example
    Delta Lake or Iceberg), so upserts rewrite only the files they touch.
    """

    def __init__(self, spark: SparkSession, name: str, row_level: bool = False):
        self.spark, self.name, self.row_level = spark, name, row_level

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame, single_file: bool = False) -> None:
        out = df.coalesce(1) if single_file else df
        if self.exists():
            out.writeTo(self.name).append()
        else:
            out.writeTo(self.name).create()

    def replace(self, df: DataFrame, single_file: bool = False) -> None:
        # Materialise first: a catalog table cannot be overwritten by a plan
        # that still reads it.
        staged = f"{self.name}__staged_{uuid.uuid4().hex[:8]}"
        df.writeTo(staged).create()
        self.spark.table(staged).writeTo(self.name).createOrReplace()
        self.spark.sql(f"DROP TABLE {staged}")


def work_root(spark: SparkSession, explicit: str | None = None) -> str:
    """A fresh folder for a job's own tables, in the cluster's shared checkpoint folder.

    Uses ``explicit`` when given; otherwise the session's checkpoint
    directory (``spark.checkpoint.dir``), which must be on storage every
    executor can reach.
    """
    base = explicit or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("no output folder given and spark.checkpoint.dir is not set")
    return f"{base.rstrip('/')}/tidemark-{uuid.uuid4().hex}"
