"""Physical plans: range filters reach the scan, no nested loops, no Python UDFs."""

from tidemark.plans import detection, reports


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_key_range_is_pushed_to_the_scan(spark, data_dir):
    plan = plan_text(detection.new_rows(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(person_id), GreaterThan(person_id," in plan
    assert "LessThanOrEqual(person_id," in plan


def test_update_window_is_pushed_to_the_scan(spark, data_dir):
    plan = plan_text(detection.updated_rows_by_time(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThan(date_modified," in plan and "LessThanOrEqual(date_modified," in plan


def test_multi_fk_is_an_equi_join(spark, data_dir):
    plan = plan_text(detection.related_rows_multi_fk(spark, f"{data_dir}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_child_keys_are_aggregated_before_the_join(spark, data_dir):
    plan = plan_text(detection.related_rows(spark, f"{data_dir}/sf0.001"))
    assert "HashAggregate" in plan and "LeftSemi" in plan


def test_no_python_in_the_hot_path(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (
        detection.change_set(spark, root),
        reports.fit_text_width(spark, root),
        reports.destination_reconcile(spark, root),
        reports.landing_current_state(spark, root),
    ):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_change_set_does_not_deduplicate_whole_rows(spark, data_dir):
    plan = plan_text(detection.change_set(spark, f"{data_dir}/sf0.001"))
    for line in plan.splitlines():
        if line.startswith("Keys") and "notes" in line:
            raise AssertionError(f"whole-row aggregate in the change set plan: {line}")
