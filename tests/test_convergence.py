"""Property: after random inserts and updates, the next sync makes the destination equal the source."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_sync import build_warehouse, new_store, person_row
from tidemark.plans import runs

D = dt.datetime


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n_initial=st.integers(1, 8),
    updates=st.lists(st.tuples(st.integers(0, 7), st.integers(1, 23)), max_size=5),
    n_new=st.integers(0, 4),
)
def test_sync_converges(spark, tmp_path_factory, n_initial, updates, n_new):
    base = tmp_path_factory.mktemp("conv")
    first = [person_row(i) for i in range(n_initial)]
    store = new_store(spark, str(base / "store"))
    runs.sync_person(spark, build_warehouse(spark, str(base / "wh1"), first), store, clock=D(2024, 6, 1))
    rows = {r[0]: r for r in first}
    for key, hour in updates:
        if key in rows:
            r = rows[key]
            rows[key] = (r[0], r[1], f"u{hour}", r[3], r[4], r[5], D(2024, 6, 2, hour), r[7] + 1, r[8])
    for i in range(n_new):
        rows[100 + i] = person_row(100 + i)
    second = list(rows.values())
    out = runs.sync_person(spark, build_warehouse(spark, str(base / "wh2"), second), store, clock=D(2024, 6, 3))
    got = sorted((r.person_id, r.email, r.row_version, r.date_modified) for r in out.collect())
    want = sorted((r[0], r[2], r[7], r[6]) for r in second)
    assert got == want
