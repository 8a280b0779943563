"""Tests for batch jobs on small inputs, checking boundaries, ties and nulls against hand-computed results."""

from datetime import date

import pytest

from tests.support import at, collect_tuples, write_tables
from tripline.plans import (
    alerts,
    escalation,
    guessing,
    locations,
    rules,
    timelines,
    tuning,
)

ONE_MICROSECOND = 0.000001


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and return its sorted rows. Input events get IDs starting at 1 and are each written twice."""

    def prepare_rows(table_name, rows):
        rows_with_ids = [
            {"event_id": event_id, "arrived_at": at(0)} | row
            for event_id, row in enumerate(rows, 1)
        ]
        return rows_with_ids * 2 if table_name.endswith("_events") else rows

    def run_job(job, **tables):
        return collect_tuples(
            job(
                spark,
                write_tables(
                    tmp_path,
                    **{name: prepare_rows(name, rows) for name, rows in tables.items()}
                ),
            )
        )

    return run_job


def make_event(second, host="A", **fields):
    return {
        "event_time": None if second is None else at(second),
        "computer_name": host,
    } | fields


def make_rdp_logon(second, host="A", **fields):
    return make_event(second, host, event_code="4624", logon_type="10") | fields


def make_failed_login(second, host="A", **fields):
    return make_event(second, host, success=False, src_ip="x") | fields


def success(second, host="A", **fields):
    return make_failed_login(second, host, success=True, **fields)


def test_attack_chain_matches_earliest_event_per_stage_in_order_within_one_hour(run):
    admin_fields = {"account_privileges": "Local Admin"}
    assert run(
        escalation.attack_chain,
        login_events=[
            make_rdp_logon(0),
            make_rdp_logon(0, "B"),
            make_rdp_logon(0, "C"),
            make_rdp_logon(0, None),
            make_rdp_logon(None),
            make_rdp_logon(0, logon_type="2"),
        ],
        privilege_events=[
            make_event(-ONE_MICROSECOND),
            make_event(0),
            make_event(5),
            make_event(100, "B"),
            make_event(3600 + ONE_MICROSECOND, "C"),
            make_event(0, None),
        ],
        process_events=[
            make_event(1, process_creator="cmd.exe"),
            make_event(10, process_creator="Excel.EXE"),
            make_event(99, "B", process_creator="excel.exe"),
        ],
        account_events=[
            make_event(9, **admin_fields),
            make_event(20, account_privileges="local admin"),
            make_event(3600, **admin_fields),
            make_event(200, "B", **admin_fields),
        ],
    ) == [
        (1, "A", at(0), at(0), at(10), at(3600), 4),
        (2, "B", at(0), at(100), None, None, 2),
    ]


def test_rollup_distinguishes_null_day_from_subtotal(run):
    day = date(2026, 3, 30)
    geo = "geo_violation"
    process = "process_rule"
    assert run(
        alerts.alert_rollup,
        login_events=[
            make_event(0, geo="usa", src_ip="x"),
            make_event(None, geo="", src_ip=None),
            make_event(0, geo=None),
        ],
        process_events=[
            make_event(16 * 3600 - ONE_MICROSECOND, None, process_creator="Chrome.exe")
        ],
    ) == [
        *[
            (0, None, geo, "high", 1, 1, 0),
            (0, day, geo, "high", 1, 1, 1),
            (0, day, process, "critical", 1, 0, 0),
        ],
        *[
            (1, None, geo, None, 1, 1, 0),
            (1, day, geo, None, 1, 1, 1),
            (1, day, process, None, 1, 0, 0),
        ],
        *[
            (2, None, None, "high", 1, 1, 0),
            (2, day, None, "critical", 1, 0, 0),
            (2, day, None, "high", 1, 1, 1),
        ],
        *[(3, None, None, None, 1, 1, 0), (3, day, None, None, 2, 1, 1)],
        *[(4, None, geo, "high", 2, 1, 1), (4, None, process, "critical", 1, 0, 0)],
        *[(5, None, geo, None, 2, 1, 1), (5, None, process, None, 1, 0, 0)],
        *[(6, None, None, "critical", 1, 0, 0), (6, None, None, "high", 2, 1, 1)],
        (7, None, None, None, 3, 1, 1),
    ]


def test_alert_context_has_inclusive_bounds_and_excludes_triggering_event(run):
    chrome_fields = {"process_creator": "chrome.exe"}
    assert run(
        alerts.alert_context,
        process_events=[
            make_event(0, **chrome_fields),
            make_event(0, **chrome_fields),
            make_event(0, None, **chrome_fields),
            make_event(None, **chrome_fields),
        ],
        login_events=[
            make_failed_login(-600),
            make_failed_login(-600 - ONE_MICROSECOND),
            success(600),
            make_event(0),
            make_failed_login(0, "a"),
            make_failed_login(0, None),
        ],
        privilege_events=[
            make_event(600),
            make_event(-1),
            make_event(600 + ONE_MICROSECOND),
            make_event(None),
        ],
    ) == [
        (1, "A", at(0), 1, 1, 2, 1),
        (2, "A", at(0), 1, 1, 2, 1),
        (3, None, at(0), 0, 0, 0, 0),
        (4, "A", None, 0, 0, 0, 0),
    ]


def test_privilege_event_can_match_multiple_foreign_logons(run):
    assert run(
        escalation.foreign_rdp_escalation,
        login_events=[
            make_rdp_logon(0, geo="usa"),
            make_rdp_logon(600, geo=""),
            make_rdp_logon(0),
            make_rdp_logon(0, geo="USA"),
            make_rdp_logon(0, "B", geo="Peru"),
        ],
        privilege_events=[
            make_event(0, privilege_name="b", account_names=["bo", None, "Zoe", "bo"]),
            make_event(1, privilege_name="C", account_names=["Bo"]),
            make_event(600),
            make_event(1200 + ONE_MICROSECOND, privilege_name="late"),
        ],
    ) == [
        (1, "A", None, "usa", at(0), 3, at(0), ["C", "b"], ["Bo", "Zoe", "bo"]),
        (2, "A", None, "", at(600), 1, at(600), [], []),
    ]


def test_counts_failures_in_half_open_ten_minute_window_before_success(run):
    failures = [
        make_failed_login(0),
        make_failed_login(1, "B"),
        make_failed_login(2, None),
        make_failed_login(2),
        make_failed_login(600 - ONE_MICROSECOND),
        make_failed_login(600),
    ]
    successes = [
        success(600),
        success(600, None),
        success(600 - ONE_MICROSECOND),
        success(601 + ONE_MICROSECOND),
        success(None),
    ]
    null_ip_logins = [make_failed_login(0, src_ip=None)] * 5 + [success(1, src_ip=None)]
    assert run(
        guessing.brute_force_then_success,
        login_events=successes + failures + null_ip_logins,
    ) == [
        (1, "x", "A", at(600), 5, at(0), 3),
        (2, "x", None, at(600), 5, at(0), 0),
    ]


def test_lateness_is_measured_only_against_strictly_earlier_arrivals(run):
    first_batch = [make_failed_login(0, src_ip=None)] * 4 + [make_failed_login(300)]
    second_batch = [
        make_failed_login(0, src_ip=None),
        make_failed_login(-ONE_MICROSECOND, src_ip="y"),
        make_failed_login(9000),
        make_failed_login(None),
        success(-9000),
    ]
    logins = first_batch + [row | {"arrived_at": at(1)} for row in second_batch]
    assert run(tuning.lateness_loss_audit, login_events=logins) == [
        (1, 2, 0, 4),
        (5, 1, 4, 0),
        (15, 0, 4, 0),
        (60, 0, 4, 0),
    ]


def test_threshold_sweep_counts_each_failure_once_and_null_ip_as_source(run):
    failures = [
        make_failed_login(second, src_ip=None)
        for second in (0, 0, 60 - ONE_MICROSECOND, 60, 60)
    ]
    assert run(tuning.brute_force_threshold_sweep, login_events=failures) == [
        *[(1, 3, 2, 1, 5), (1, 5, 0, 0, 0), (1, 10, 0, 0, 0)],
        *[(2, 3, 4, 1, 5), (2, 5, 2, 1, 5), (2, 10, 0, 0, 0)],
        *[(10, 3, 20, 1, 5), (10, 5, 18, 1, 5), (10, 10, 0, 0, 0)],
    ]


def test_geo_lookup_selects_narrowest_ip_range_even_with_null_country(run):
    ranges = [
        (1, 0, 1023, "Peru"),
        (3, 256, 511, "Chad"),
        (2, 256, 511, "USA"),
        (4, 512, 767, None),
    ]
    addresses = [
        "0.0.0.255",
        "0.0.001.0",
        "0.0.1.255",
        "0.0.2.0",
        "0.0.4.0",
        "0.0.0.256",
        " 0.0.0.1",
        "::1",
        None,
    ]
    assert run(
        locations.geo_from_ip_ranges,
        login_events=[
            {"src_ip": address, "geo": "" if address == "0.0.1.255" else None}
            for address in addresses
        ],
        ip_ranges=[
            dict(zip(("range_id", "first_ip", "last_ip", "country"), row))
            for row in ranges
        ],
    ) == [
        (1, "0.0.0.255", None, 1, "Peru", True),
        (2, "0.0.001.0", None, 2, "USA", False),
        (3, "0.0.1.255", "", 2, "USA", True),
        (4, "0.0.2.0", None, 4, None, None),
        *[
            (event_id, addresses[event_id - 1], None, None, None, None)
            for event_id in (5, 6, 7, 8)
        ],
    ]


def test_country_switch_compares_consecutive_logons_ordered_by_time_then_id(run):
    logon_geos = [
        (0, "Peru"),
        (1, " peru "),
        (2, " "),
        (3601, "Chad"),
        (3601, "Mali"),
        (7201 + ONE_MICROSECOND, "Peru"),
    ]
    assert run(
        locations.country_switch_logons,
        login_events=[success(second, geo=geo) for second, geo in logon_geos],
    ) == [
        (4, "A", at(3601), "chad", 2, at(1), "peru"),
        (5, "A", at(3601), "mali", 4, at(3601), "chad"),
    ]


def test_privilege_attribution_uses_latest_logon_and_preserves_null_fields(run):
    assert run(
        escalation.privilege_logon_attribution,
        login_events=[
            make_rdp_logon(0, src_ip="x"),
            make_rdp_logon(0, logon_type=None),
            make_rdp_logon(None),
            make_rdp_logon(0, None),
            make_failed_login(0),
        ],
        privilege_events=[
            make_event(0),
            make_event(-ONE_MICROSECOND),
            make_event(None),
            make_event(0, None),
        ],
    ) == [
        (1, "A", at(0), 2, at(0), None, None),
        (2, "A", at(-ONE_MICROSECOND), None, None, None, None),
        (3, "A", None, None, None, None, None),
        (4, None, at(0), None, None, None, None),
    ]


def test_session_ends_at_next_logon_or_logoff(run):
    logoff_fields = {"event_code": "4634"}
    session_events = [
        make_event(0, **logoff_fields),
        make_rdp_logon(0),
        make_rdp_logon(1, logon_type="3"),
        make_rdp_logon(1.5),
        make_event(1.5, **logoff_fields),
        make_rdp_logon(2),
    ]
    assert run(timelines.logon_sessions, login_events=session_events) == [
        (2, "A", None, "10", at(0), at(1.5), "logon", 1.5),
        (4, "A", None, "10", at(1.5), at(1.5), "logoff", 0.0),
        (6, "A", None, "10", at(2), None, None, None),
    ]


def test_last_matching_rule_takes_precedence_even_with_lower_severity(run):
    rule_rows = [
        (1, "A.exe", None, "high", "T1"),
        (2, "a.exe", "B_", "medium", None),
        (3, None, None, "high", "T3"),
    ]
    process_pairs = [
        ("a.EXE", "c:\\b_.exe"),
        ("a.exe", "c:\\bx.exe"),
        ("a.exe", None),
        (" a.exe", "b_"),
        (None, "b_"),
    ]
    assert run(
        rules.classify_by_rule_table,
        process_events=[
            {"process_creator": parent, "new_process_name": child}
            for parent, child in process_pairs
        ],
        process_rules=[
            dict(
                zip(
                    (
                        "rule_no",
                        "parent_name",
                        "child_contains",
                        "severity",
                        "technique",
                    ),
                    rule,
                )
            )
            for rule in rule_rows
        ],
    ) == [
        (1, 2, "medium", None, 2),
        (2, 1, "high", "T1", 1),
        (3, 1, "high", "T1", 1),
        (4, None, "low", None, 0),
        (5, None, "low", None, 0),
    ]
