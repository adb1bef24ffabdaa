"""Plan shape: no Python evaluation, no nested-loop or cartesian joins, limits before shuffles."""

from __future__ import annotations

import pytest

from assetrecon.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["service_extract", "inventory_extract", "clean_billing", "clean_devices", "unmatched_billing",
     "unmatched_devices", "matched_to_target", "plan_updates", "plan_inserts", "plan_retirements",
     "update_reason_counts", "first_per_service", "apply_updates"],
)
def test_no_python_or_nested_loops(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_latest_event_limits_each_task_before_the_shuffle(spark, sf0001):
    plan = physical(jobs.latest_install_event(spark, sf0001))
    assert "WindowGroupLimit" in plan
    head = plan.split("Exchange hashpartitioning")[-1]
    assert "WindowGroupLimit" in head, "the partial limit must run below the shuffle"


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = physical(jobs.filter_in_service(spark, sf0001))
    assert "PushedFilters: [IsNotNull(location_id), Not(EqualTo(location_id,0))" in plan


def test_first_row_per_service_aggregates_map_side(spark, sf0001):
    plan = physical(jobs.first_per_service(spark, sf0001))
    assert plan.count("Aggregate") >= 2, "expected a partial and a final aggregate"
