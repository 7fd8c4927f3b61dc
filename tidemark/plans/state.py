"""Preview jobs over the stored state: pending counts and next cursors (write nothing)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import marks
from tidemark.plans import sync
from tidemark.sources.warehouse import Warehouse
from tidemark.spec import load_config

CLOCK = dt.datetime(2025, 1, 1)


def pending_count(spark: SparkSession, root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Rows each configured table would load in a sync at ``clock``, before rejects."""
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"), wh.table("relations"))
    return sync.pending_counts(spark, config, wh, wh.table("keylog"), clock)


def next_watermarks(spark: SparkSession, root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Dry run: the cursor values a sync at ``clock`` would commit, per table and cursor."""
    wh = Warehouse(spark, root)
    config = load_config(wh.table("table_defs"), wh.table("relations"))
    rows = sync.next_cursor_rows(config, wh, wh.table("keylog"), clock)
    return marks.marks_frame(spark, rows)
