"""Jobs that bring destinations back in line: deletions carried over, missed rows loaded, diverged rows repaired."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import ntz
from tidemark.operators import marks
from tidemark.operators.audit import audit_rows
from tidemark.operators.clean import enforce_reject_limit, quarantine_rows
from tidemark.operators.compact import latest_per_key, null_safe_equal
from tidemark.operators.keysets import deleted_keys, key_set, keys_only_in, merged
from tidemark.plans.runs import CLOCK, DESTINATIONS, INVOICE, PERSON, PERSON_NAME, Deployment, deployment
from tidemark.plans.sync import append_audit, flag_changes
from tidemark.sources.sinks import append_load


def delete_sync(spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Move persons that the source no longer has from ``dw_person`` to ``dw_person_deleted``.

    Only the key decides.  Rows are archived, with ``deleted_at``, before they
    are removed; a run that stopped in between archives them again.  An empty
    source removes nothing.  Returns the rows this run archived.
    """
    d = deployment(spark, root, store_root)
    dest, archive, source = d.table("dw_person"), d.table("dw_person_deleted"), d.sources.table(PERSON)
    current = dest.read()
    if source.isEmpty():
        return current.where(F.lit(False)).withColumn("deleted_at", ntz(clock))
    gone = deleted_keys(current, source, "person_id").checkpoint()
    archived = current.join(gone, "person_id", "left_semi").select(*current.columns, ntz(clock).alias("deleted_at")).checkpoint()
    if archived.isEmpty():
        return archived
    archive.append(archived)
    touched = dest.bucket_values(gone)
    dest.replace_buckets(dest.read(touched).join(gone, "person_id", "left_anti").select(*current.columns), touched)
    return archived


def _loaded_keys(d: Deployment, table: str, key: str) -> DataFrame:
    """The set of keys that ever landed, brought up to date from the runs since it was last stored."""
    stored, landing = d.table("loaded_keys"), d.table(DESTINATIONS[table])
    known = stored.read().where(F.col("table_name") == table) if stored.exists() else None
    top = known.agg(F.max("run_id")).first()[0] if known is not None else None
    rows = landing.read()
    last = landing.column_max("run_id")
    new = key_set(rows if top is None else rows.where(F.col("run_id") > top), key)
    if last is not None and last != top:
        stored.append(new.select(F.lit(table).alias("table_name"), "word", "bits", F.lit(last).cast("bigint").alias("run_id")))
        known = stored.read().where(F.col("table_name") == table)
    return merged(known) if known is not None else new


def missed_row_reload(spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK) -> DataFrame:
    """Append source rows that the key cursor has passed but that never landed.

    The keys that landed are kept as a set in ``loaded_keys``, which each run
    extends by what landed since; so a run doesn't read old landing rows.
    Cursors stay as they are, and rows above them are left to the next sync.
    Returns ``(table_name, key_value, date_created)`` of the appended rows.
    """
    d = deployment(spark, root, store_root)
    run_id = d.next_run_id()
    report = None
    for table in (PERSON_NAME, INVOICE):
        key = d.config.table(table).pk
        cursor = marks.stored_cursors(d.state.keylog.read(), table).get(key)
        source = d.sources.table(table)
        passed = source.where(F.col(key) <= F.lit(cursor).cast("bigint"))
        missing = keys_only_in(key_set(passed, key), _loaded_keys(d, table, key), key)
        missed = passed.join(missing, key, "left_semi").select(*source.columns).checkpoint()
        if not missed.isEmpty():
            append_load(missed, d.table(DESTINATIONS[table]), {"run_id": F.lit(run_id), "loaded_at": ntz(clock)})
            append_audit(d.state.auditlog, audit_rows(missed, table, key, clock))
        found = missed.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "date_created")
        report = found if report is None else report.unionByName(found)
    return report


def destination_repair(
    spark: SparkSession, root: str, store_root: str, clock: dt.datetime = CLOCK, reject_limit: int | None = None
) -> DataFrame:
    """Give ``dw_person`` the source's values for every person, one row each; returns it afterwards.

    Persons that only the destination has keep their latest row, as do those
    whose source row doesn't fit and is quarantined.  Load times stay, and new
    persons get the clock.  Only added and changed persons are audited;
    cursors play no part and stay.
    """
    d = deployment(spark, root, store_root)
    dest = d.table("dw_person")
    columns = dest.read().columns
    own = [c for c in columns if c != "dw_loaded_at"]
    flagged = flag_changes(d.sources.table(PERSON), d.config.table(PERSON), d.source_columns, d.target(PERSON)).checkpoint()
    rejected = flagged.where("_reject is not null")
    enforce_reject_limit(PERSON, rejected.count(), reject_limit)
    kept = latest_per_key(dest.read(), ["person_id"], ["dw_loaded_at"]).select(F.struct(*columns).alias("old"))
    source = flagged.where("_reject is null").select(F.struct(*own).alias("new"))
    both = kept.join(source, F.col("old.person_id") == F.col("new.person_id"), "full_outer")
    known = F.col("new").isNotNull()
    values = [F.when(known, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in own]
    changed = known & (F.col("old").isNull() | ~null_safe_equal(own, "old", "new"))
    repaired = both.select(*values, F.coalesce("old.dw_loaded_at", ntz(clock)).alias("dw_loaded_at"), F.coalesce(changed, F.lit(False)).alias("_changed")).checkpoint()
    reasons = quarantine_rows(rejected, "person_id").withColumnRenamed("person_id", "key_value")
    d.state.quarantine.append(reasons.select(
        F.lit(PERSON).alias("table_name"), "key_value", "column_name", "byte_length", "byte_width", ntz(clock).alias("date_created"), F.lit(d.next_run_id()).cast("bigint").alias("run_id")
    ))
    dest.replace(repaired.select(*columns))
    append_audit(d.state.auditlog, audit_rows(repaired.where("_changed"), PERSON, "person_id", clock))
    return dest.read()
