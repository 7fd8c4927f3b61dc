"""Run a sync or a preview from ``spark-submit``.

    spark-submit -m tidemark sync    --warehouse W --store S [--only T] [--clock ISO]
    spark-submit -m tidemark preview --warehouse W [--clock ISO]
    spark-submit -m tidemark lag     --warehouse W [--clock ISO]

``sync`` loads every configured table (or ``--only`` one and its children)
and prints the rows loaded per table; ``preview`` prints the pending rows and
the cursors a sync would commit, writing nothing; ``lag`` prints how far each
table's committed cursor trails its source.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tidemark.plans import reports, runs, state


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("command", choices=["sync", "preview", "lag"])
    parser.add_argument("--warehouse", required=True, help="folder of source, configuration and catalog tables")
    parser.add_argument("--store", help="folder of destination and state tables (sync only)")
    parser.add_argument("--only", help="sync one configured table and its direct children")
    parser.add_argument("--rename", choices=["keep", "strip", "replace"], default="keep")
    parser.add_argument("--schema", help="schema for --rename replace")
    parser.add_argument("--clock", help="run clock (ISO timestamp, zone-less); default: now, UTC")
    args = parser.parse_args(argv)
    clock = dt.datetime.fromisoformat(args.clock) if args.clock else dt.datetime.now(dt.UTC).replace(tzinfo=None)
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "sync":
        if not args.store:
            parser.error("sync needs --store")
        runs.sync_all(spark, args.warehouse, args.store, clock, args.only, args.rename, args.schema).show(truncate=False)
    elif args.command == "preview":
        state.pending_count(spark, args.warehouse, clock).show(truncate=False)
        state.next_watermarks(spark, args.warehouse, clock).show(truncate=False)
    else:
        reports.sync_lag_report(spark, args.warehouse, clock).show(truncate=False)


if __name__ == "__main__":
    main()
