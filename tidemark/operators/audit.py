"""Audit rows: one per loaded row, naming the table, its key column and key value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz


def audit_rows(changes: DataFrame, table: str, key: str, run_ts: dt.datetime) -> DataFrame:
    """Audit rows of one load; all rows of a table and run share one timestamp."""
    return changes.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("col_name"),
        F.col(key).cast("bigint").alias("value"),
        ntz(run_ts).alias("date_created"),
    )
