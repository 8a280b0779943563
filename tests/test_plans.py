"""Tests for physical plan properties that do not affect results but determine performance on large tables."""

import re

import pytest

from tripline import catalog

JOBS = catalog.jobs()


@pytest.fixture
def plan_of(spark, configure, company_logs):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return (
        lambda name: JOBS[name](spark, company_logs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name", ["geo_alerts", "process_rule_alerts", "failed_login_messages"]
)
def test_stateless_detections_parse_each_payload_once_and_never_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic," in plan
    assert "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("failed_login_spikes")
    assert "Not(EqualTo(success,true))" in plan
    assert (
        "ReadSchema: struct<event_id:bigint,event_time:timestamp,computer_name:string,success:boolean>"
        in plan
    )


def test_dashboard_pushes_down_time_filter_and_applies_map_side_limit(plan_of):
    plan = plan_of("dashboard_overview")
    assert "GreaterThanOrEqual(arrived_at," in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "rdp_privilege_alerts",
        "host_alias_correlations",
        "foreign_rdp_escalation",
        "brute_force_episodes",
    ],
)
def test_range_joins_are_keyed_by_time_bucket(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"SortMergeJoin \[[^\]]*slot#", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize("name", ["classify_by_rule_table", "geo_from_ip_ranges"])
def test_lookups_add_no_shuffle_beyond_deduplication(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 1
