"""Minimum and maximum of numeric columns from Parquet footer statistics.

Every run starts by reading the key bounds of its tables.  Scanning a key
column of a very large table for that costs a full pass each run, while the
Parquet footers already hold per-row-group minima and maxima.  Spark's
DataSource V2 Parquet reader answers MIN, MAX and COUNT from them when
aggregate pushdown is on, so the bounds are read in a child session (same
cluster, its own SQL settings) with that reader enabled.  The user's session
settings are never changed.  Whenever the statistics cannot answer (no
statistics, unsupported type), the ordinary aggregate is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

FOOTER_TYPES = (ByteType, ShortType, IntegerType, LongType)


# One child session per user session (kept with its parent, so the key is
# never reused); a new session's first query pays for setting up its state.
_CHILDREN: dict[int, tuple[SparkSession, SparkSession]] = {}


def _footer_session(spark: SparkSession) -> SparkSession:
    v1 = [s for s in spark.conf.get("spark.sql.sources.useV1SourceList", "").split(",") if s and s.strip() != "parquet"]
    known = _CHILDREN.get(id(spark))
    if known is not None and known[0] is spark:
        child = known[1]
    else:
        child = spark.newSession()
        child.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        _CHILDREN[id(spark)] = (spark, child)
    child.conf.set("spark.sql.sources.useV1SourceList", ",".join(v1))
    return child


def column_extremes(spark: SparkSession, path, fallback: DataFrame, mins=(), maxes=()) -> dict:
    """``{"min_<c>": .., "max_<c>": ..}`` for the given integer columns of a Parquet path (or paths)."""
    aggs = [F.min(c).alias(f"min_{c}") for c in mins] + [F.max(c).alias(f"max_{c}") for c in maxes]
    schema = fallback.schema
    if all(isinstance(schema[c].dataType, FOOTER_TYPES) for c in (*mins, *maxes)):
        try:
            paths = [path] if isinstance(path, str) else list(path)
            reader = _footer_session(spark).read.schema(schema)
            return reader.parquet(*paths).agg(*aggs).first().asDict()
        except Exception:
            pass
    return fallback.agg(*aggs).first().asDict()
