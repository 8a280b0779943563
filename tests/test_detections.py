"""Edge case tests for the four detections and the dashboard metrics."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support import (
    arrow_table,
    at,
    collect_column,
    iso_timestamp,
    make_record,
    records,
    collect_tuples,
)
from tripline import config, dashboard, detections
from tripline.config import DEFAULT_POLICY, Policy, ProcessRule
from tripline.sources.messages import parse_logins, parse_privileges, parse_processes


def logins(spark, payloads):
    return parse_logins(records(spark, config.LOGIN_TOPIC, payloads))


def launches(spark, *pairs):
    payloads = [
        {"ProcessCreator": parent, "NewProcessName": child} for parent, child in pairs
    ]
    return parse_processes(records(spark, config.PROCESS_TOPIC, payloads))


def failures(src_ip, *seconds):
    return [
        {"src_ip": src_ip, "success": False, "timestamp": iso_timestamp(second)}
        for second in seconds
    ]


def test_geo_allowlist_requires_exact_match_and_ignores_nulls(spark):
    logins_df = logins(
        spark,
        [{"geo": geo} for geo in ("USA", "Egypt", "usa", "USA ", "", "Oskuria", None)],
    )
    assert collect_column(detections.detect_geo_violations(logins_df), "geo") == [
        "",
        "Oskuria",
        "USA ",
        "usa",
    ]
    assert (
        detections.detect_geo_violations(
            logins_df, Policy(allowed_countries=("usa",))
        ).count()
        == 5
    )
    assert (
        detections.detect_geo_violations(
            logins_df, Policy(allowed_countries=())
        ).count()
        == 6
    )


def test_brute_force_alerts_in_every_sliding_window_with_five_failures(spark):
    payloads = failures("four", 1, 2, 3, 4) + failures("five", 1, 2, 3, 4, 4)
    payloads += [{"src_ip": "four", "success": "false", "timestamp": iso_timestamp(5)}]
    alerts_df = detections.detect_brute_force(logins(spark, payloads))
    assert collect_tuples(alerts_df) == [
        ("five", at(start), at(start + 120), 5, "bruteforce_attempt", "critical")
        for start in (-90, -60, -30, 0)
    ]


def test_brute_force_excludes_window_end_and_groups_null_source_ips(spark):
    payloads = failures("edge", 0, 30, 60, 90, 120) + failures(
        None, 0, 30, 60, 90, 119.999999
    )
    assert collect_tuples(
        detections.detect_brute_force(logins(spark, payloads)), "src_ip", "start_time"
    ) == [(None, at(0))]


def test_process_rules_match_parent_only_unless_match_child_is_enabled(spark):
    processes_df = launches(
        spark,
        ("WINWORD.EXE", "C:\\PowerShell.exe"),
        ("explorer.exe", "C:\\chrome.exe"),
        ("chrome.exe", None),
        ("C:\\excel.exe", "cmd.exe"),
        (None, "cmd.exe"),
    )
    assert collect_tuples(
        detections.detect_suspicious_processes(processes_df),
        "ProcessCreator",
        "severity",
    ) == [
        ("WINWORD.EXE", "high"),
        ("chrome.exe", "critical"),
        ("explorer.exe", "high"),
    ]
    strict_alerts_df = detections.detect_suspicious_processes(
        processes_df, Policy(match_child=True)
    )
    assert collect_column(strict_alerts_df, "ProcessCreator") == ["WINWORD.EXE"]


def test_last_matching_rule_takes_precedence_even_if_it_suppresses_alert(spark):
    rules = (
        ProcessRule("a.exe", None, "critical", "T1"),
        ProcessRule("A.exe", "Safe", "low", None),
    )
    policy = Policy(process_rules=rules, match_child=True)
    processes_df = launches(spark, ("a.exe", "x"), ("a.exe", "safe"), ("b.exe", "x"))
    classified_df = detections.classify_processes(processes_df, policy)
    assert collect_tuples(
        classified_df, "record_id", "severity", "mitre_technique"
    ) == [
        (0, "critical", "T1"),
        (1, "low", None),
        (2, "low", None),
    ]
    assert (
        detections.detect_suspicious_processes(
            processes_df, Policy(process_rules=())
        ).count()
        == 0
    )


def test_rdp_logon_joins_privilege_events_up_to_ten_minutes_later(spark):
    logon = {
        "EventCode": 4624,
        "LogonType": "10",
        "ComputerName": "WKS-7",
        "timestamp": iso_timestamp(599),
    }
    logons_df = logins(
        spark, [logon, logon, logon | {"LogonType": 3}, logon | {"EventCode": 4625}]
    )
    privilege_events = [
        {"ComputerName": "WKS-7", "timestamp": iso_timestamp(599 + gap)}
        for gap in (-1, 0, 600, 600.000001)
    ]
    privilege_events += [{"ComputerName": "WKS7", "timestamp": iso_timestamp(600)}]
    alerts_df = detections.detect_rdp_privilege(
        logons_df,
        parse_privileges(records(spark, config.PRIVILEGE_TOPIC, privilege_events)),
    )
    assert collect_column(alerts_df, "priv_time") == [
        at(599),
        at(599),
        at(1199),
        at(1199),
    ]


def test_policy_from_dict_parses_and_validates_values():
    rule = {
        "parent": "a.exe",
        "child_contains": None,
        "severity": "high",
        "technique": "T1",
    }
    policy = Policy.from_dict(
        {"allowed_countries": ["X"], "lateness": 90, "process_rules": [rule]}
    )
    overrides = {"allowed_countries": ("X",), "process_rules": (ProcessRule(**rule),)}
    assert policy == replace(
        DEFAULT_POLICY, lateness=timedelta(seconds=90), **overrides
    )
    with pytest.raises(ValueError, match="failure_slide"):
        Policy.from_dict({"failure_slide": 600})


def test_flags_only_alert_topics_and_exact_top_level_severities(spark):
    payloads = [
        {"severity": severity}
        for severity in ("high", "critical", "HIGH", "high ", 3, ["high"])
    ]
    payloads += [{"agent": {"severity": "high"}}, "severity high", None]
    for topic, num_flagged in (
        (config.RDP_ALERTS, 2),
        (config.GEO_ALERTS, len(payloads)),
    ):
        flags = collect_tuples(
            dashboard.flag_suspicious(records(spark, topic, payloads)),
            "record_id",
            "suspicious",
        )
        assert flags == [
            (record_id, record_id < num_flagged) for record_id in range(len(payloads))
        ]


def test_topic_feed_returns_latest_100_records_newest_first(spark):
    records_df = records(
        spark, config.LOGIN_TOPIC, [{"severity": "high"}] * 2 + ["raw text"] * 99
    )
    feed = dashboard.topic_feed(records_df, config.LOGIN_TOPIC).collect()
    assert [(row.entry_no, row.record_id) for row in feed] == [
        (n, 101 - n) for n in range(1, 101)
    ]
    assert {(row.total, row.suspicious_count, row.suspicion_rate) for row in feed} == {
        (100, 1, 1)
    }
    assert dashboard.topic_feed(records_df, config.GEO_ALERTS).count() == 0
    with pytest.raises(ValueError, match="unknown topic"):
        dashboard.topic_feed(records_df, config.RDP_ALERTS)


def test_partition_and_offset_break_arrival_time_ties(spark):
    rows = [
        make_record(0, "t", None, 1),
        make_record(1, "t", None) | {"partition_no": 1},
    ]
    rows += [make_record(2, "t", None), make_record(3, "t", None)]
    recent_df = dashboard.get_recent_logs(
        spark.createDataFrame(arrow_table("topic_records", rows)), 3
    )
    assert collect_tuples(recent_df, "entry_no", "record_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
    ]


def test_suspicion_rate_rounds_half_to_even(spark):
    cases = [
        (0, 0, None),
        (1, 8, 12),
        (2, 3, 67),
        (3, 8, 38),
        (23, 40, 58),
        (109, 200, 54),
    ]
    counts_df = spark.createDataFrame(
        [case[:2] for case in cases], "suspicious bigint, total bigint"
    )
    assert (
        collect_tuples(counts_df.withColumn("rate", dashboard.suspicion_rate()))
        == cases
    )


def test_summaries_include_empty_topics_and_ignore_unlisted_topics(spark):
    records_df = records(spark, "a", [{"severity": "high"}, None]).union(
        records(spark, "other", [None])
    )
    summary_df = dashboard.summarize_topics(
        dashboard.flag_suspicious(records_df), ["a", "empty"]
    )
    assert collect_tuples(summary_df) == [("a", 2, 1), ("empty", 0, 0)]
    assert collect_tuples(dashboard.overall_summary(summary_df)) == [(2, 2, 1)]
