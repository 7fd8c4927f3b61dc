"""Change detection and cursor rules on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.bounds import epoch_millis
from tidemark.operators import detect
from tidemark.plans.cursors import plan_changes, plan_table_run
from tidemark.spec import Relation, TableSpec

D = dt.datetime
PERSON = TableSpec("db1.person", "person_id", update_column="date_modified")
NAMES = TableSpec("db1.person_name", "person_name_id")
INVOICE = TableSpec("db2.invoice", "invoice_id")
BY_NAME = Relation("person_names", "db1.person", "db1.person_name")
BY_CUSTOMER = Relation("person_invoices", "db1.person", "db2.invoice", "person_id", ("customer_id",))
BY_ANY_PARTY = Relation("person_invoices_any", "db1.person", "db2.invoice", "person_id", ("customer_id", "payer_id"))
CLOCK = D(2024, 1, 3)


def example(spark):
    person = spark.createDataFrame(
        [
            (1, D(2024, 1, 1)), (2, D(2024, 1, 2, 12)), (3, D(2024, 1, 2)), (4, None),
            (5, D(2024, 1, 2, 6)), (6, D(2024, 1, 3)), (7, D(2024, 1, 4)), (8, D(2024, 1, 4)),
        ],
        "person_id bigint, date_modified timestamp_ntz",
    )
    names = spark.createDataFrame([(10, 1), (11, 4), (12, 4)], "person_name_id bigint, person_id bigint")
    invoice = spark.createDataFrame(
        [(100, 3, 3), (101, 5, 1), (102, None, None), (103, 99, None)],
        "invoice_id bigint, customer_id bigint, payer_id bigint",
    )
    return person, names, invoice


CURSORS = {
    "person_id": 7,
    "date_modified": epoch_millis(D(2024, 1, 2)),
    "db1_person_name_person_name_id": 10,
    "db2_invoice_invoice_id": 100,
}


def _plan(invoice_relation, cursors=CURSORS):
    return plan_table_run(
        PERSON, cursors, {"min_key": 1, "max_key": 8}, CLOCK, "time",
        [BY_NAME, invoice_relation],
        {"db1.person_name": NAMES, "db2.invoice": INVOICE},
        {"db1.person_name": {"min_key": 10, "max_key": 12}, "db2.invoice": {"min_key": 100, "max_key": 103}},
    )


def _keys(df, key="person_id"):
    return sorted(r[0] for r in df.select(key).collect())


def test_three_table_example(spark):
    person, names, invoice = example(spark)
    plan = _plan(BY_CUSTOMER)
    changes = plan_changes(person, plan, {"db1.person_name": names, "db2.invoice": invoice}, "time")
    assert _keys(changes) == [2, 4, 5, 6, 8]
    assert plan.commit == {
        "person_id": 8,
        "date_modified": epoch_millis(CLOCK),
        "date_modified_next": epoch_millis(CLOCK),
        "db1_person_name_person_name_id": 12,
        "db2_invoice_invoice_id": 103,
    }


def test_any_of_several_foreign_keys(spark):
    person, names, invoice = example(spark)
    plan = _plan(BY_ANY_PARTY)
    changes = plan_changes(person, plan, {"db1.person_name": names, "db2.invoice": invoice}, "time")
    assert _keys(changes) == [1, 2, 4, 5, 6, 8]


def test_change_set_has_each_row_once(spark):
    person, names, invoice = example(spark)
    new = detect.new_rows(person, "person_id", 4, 8)
    upd = detect.updated_rows_by_time(person, "person_id", 7, "date_modified", D(2024, 1, 2), CLOCK)
    rel = detect.related_rows(person, names, "person_id", "person_id", "person_name_id", 9, 12)
    out = detect.change_set(new, upd, [rel])
    assert _keys(out) == [1, 2, 4, 5, 6, 7, 8]
    assert out.count() == 7


def test_range_bounds_and_no_cursor(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "k")
    assert _keys(detect.new_rows(df, "k", 3, 6), "k") == [4, 5, 6]
    assert _keys(detect.new_rows(df, "k", None, 2), "k") == [0, 1, 2]
    assert detect.new_rows(df, "k", 3, None).count() == 0
    assert _keys(detect.new_rows_capped(df, "k", -1, 9, 4), "k") == [0, 1, 2, 3]


def test_sparse_keys_cap_is_a_key_span(spark):
    df = spark.createDataFrame([(0,), (1,), (100,), (101,)], "k bigint")
    assert _keys(detect.new_rows_capped(df, "k", 1, 101, 50), "k") == []
    assert _keys(detect.new_rows_capped(df, "k", 51, 101, 50), "k") == [100, 101]


def test_null_and_orphan_foreign_keys_match_nothing(spark):
    person, _, invoice = example(spark)
    out = detect.related_rows_multi_fk(person, invoice, "person_id", ["customer_id", "payer_id"], "invoice_id", 101, 103)
    assert out.count() == 0


def test_capped_edge(spark):
    person, _, invoice = example(spark)
    rows, cursor = detect.related_rows_capped(person, invoice, "person_id", ["customer_id"], "invoice_id", 99, 103, 2)
    assert _keys(rows) == [3, 5] and cursor == 101
    rows, cursor = detect.related_rows_capped(person, invoice, "person_id", ["customer_id"], "invoice_id", 103, 103, 2)
    assert rows.count() == 0 and cursor == 103


def test_version_update_column(spark):
    df = spark.createDataFrame([(1, 1), (2, 5), (3, 7), (4, None)], "k bigint, v bigint")
    assert _keys(detect.updated_rows_by_version(df, "k", 3, "v", 3, 7), "k") == [2, 3]


def test_sweep_trace():
    t0, t1 = epoch_millis(D(2000, 1, 1)), epoch_millis(D(2000, 7, 1))
    spec = TableSpec("t", "k", update_column="ts", max_record_pull=4)
    cursors = {"increment_ts_k": -1, "ts": t0, "ts_next": t1, "k": 9}
    bounds = {"min_key": 0, "max_key": 9}
    clock = D(2001, 1, 1)
    seen = []
    for _ in range(4):
        plan = plan_table_run(spec, cursors, bounds, clock, "time")
        u = plan.update
        seen.append(((u.key_lo, u.key_hi), (u.lo, u.hi)))
        cursors = {**cursors, **plan.commit}
    assert seen == [
        ((-1, 3), (t0, t1)),
        ((3, 7), (t0, t1)),
        ((7, 11), (t0, t1)),
        ((-1, 3), (t1, epoch_millis(clock))),
    ]


def test_cursor_rules_key_and_edges():
    capped = TableSpec("t", "k", max_record_pull=10)
    # missing cursor starts at min - 1, capped span, never below the stored cursor
    assert plan_table_run(capped, {}, {"min_key": 0, "max_key": 25}, CLOCK).commit == {"k": 9}
    assert plan_table_run(capped, {"k": 9}, {"min_key": 0, "max_key": 25}, CLOCK).key_range == (9, 19)
    assert plan_table_run(capped, {"k": 40}, {"min_key": 0, "max_key": 25}, CLOCK).commit == {"k": 40}
    # empty table: nothing read, cursor kept
    empty = plan_table_run(capped, {"k": 5}, {"min_key": None, "max_key": None}, CLOCK)
    assert empty.empty and empty.commit == {}
    # update cursors absent: both start at the clock
    timed = TableSpec("t", "k", update_column="ts")
    plan = plan_table_run(timed, {}, {"min_key": 0, "max_key": 5}, CLOCK, "time")
    assert plan.update is None and plan.commit["ts"] == plan.commit["ts_next"] == epoch_millis(CLOCK)
    # an edge to a child left out of the run keeps its cursor
    plan = plan_table_run(
        PERSON, {"db1_person_name_person_name_id": 4}, {"min_key": 1, "max_key": 8}, CLOCK, "time",
        [BY_NAME], {"db1.person_name": NAMES}, {"db1.person_name": {"min_key": 1, "max_key": 9}}, selected={"db1.person"},
    )
    assert plan.edges == [] and plan.commit["db1_person_name_person_name_id"] == 4


def test_edge_cap_follows_the_child_cap():
    child = TableSpec("db2.invoice", "invoice_id", max_record_pull=2)
    args = (
        PERSON, {"db2_invoice_invoice_id": 100}, {"min_key": 1, "max_key": 8}, CLOCK, "time", [BY_CUSTOMER],
        {"db2.invoice": child}, {"db2.invoice": {"min_key": 100, "max_key": 103}},
    )
    assert plan_table_run(*args).commit["db2_invoice_invoice_id"] == 102
    assert plan_table_run(*args, cap_edges=False).commit["db2_invoice_invoice_id"] == 103


def test_custom_query_requires_key_query():
    import pytest

    with pytest.raises(ValueError):
        TableSpec("t", "k", query="SELECT 1")
    with pytest.raises(ValueError):
        TableSpec("t", "k", key_query="SELECT 1")


def test_custom_key_query_needs_the_key_column(spark):
    import pytest

    from tidemark.operators.marks import custom_key_query

    with pytest.raises(ValueError):
        custom_key_query(spark, "SELECT 1 AS other", "k")
    assert custom_key_query(spark, "SELECT 5 AS k", "k").first()["k"] == 5


def test_date_column_rereads_boundary_day(spark):
    from tidemark.plans.cursors import direct_predicate

    df = spark.createDataFrame([(1, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 1))], "k bigint, d date")
    spec = TableSpec("t", "k", update_column="d")
    plan = plan_table_run(spec, {"k": 5, "d": epoch_millis(D(2024, 1, 2, 10))}, {"min_key": 1, "max_key": 2}, D(2024, 1, 3), "time")
    assert _keys(df.where(F.coalesce(direct_predicate(df, plan, "time"), F.lit(False))), "k") == [1]
