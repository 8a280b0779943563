"""The four detections. Each takes parsed messages, batch or streaming, and returns alerts.

The conditions are also exposed as column expressions, so that archive jobs apply the same rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from tripline import config
from tripline.config import DEFAULT_POLICY, Policy, ProcessRule
from tripline.functions.times import SECOND, interval, format_interval, to_micros
from tripline.operators.joins import join_within
from tripline.sources.messages import (
    PROCESS_SCHEMA,
    parse_logins,
    parse_privileges,
    parse_processes,
)
from tripline.sources.tables import filter_not_null

# Constant fields for each alert type.
GEO_LABELS = {"alert_type": "geo_violation", "severity": "high"}
BRUTE_FORCE_LABELS = {"alert_type": "bruteforce_attempt", "severity": "critical"}
RDP_LABELS = {
    "alert_type": "rdp_privilege_correlation",
    "severity": "high",
    "mitre_technique": "T1078",
}

_MIN_EVENT_TIME_SHIFT = timedelta(days=2000 * 365)


def with_labels(alerts: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Append constant columns."""
    return alerts.withColumns({name: lit(value) for name, value in labels.items()})


def _event_time_shift_micros(policy: Policy) -> int:
    """Return an offset in microseconds that shifts year 1 past the Unix epoch and preserves window alignment."""
    step = math.lcm(to_micros(policy.failure_slide), to_micros(SECOND))
    return -(-to_micros(_MIN_EVENT_TIME_SHIFT) // step) * step


def with_shifted_watermark(
    events: DataFrame, policy: Policy = DEFAULT_POLICY, time_col: str = "event_time"
) -> DataFrame:
    """Apply a watermark with a delay of ``policy.lateness`` so a stream can close windows and evict state.

    Spark's initial watermark is the Unix epoch, which would drop events from zeroed clocks. Event times
    are therefore shifted forward, and results must be shifted back with ``restore_event_times``.
    """
    if not events.isStreaming:
        return events
    shifted = events.withColumn(
        time_col,
        timestamp_micros(unix_micros(time_col) + _event_time_shift_micros(policy)),
    )
    return shifted.withWatermark(time_col, format_interval(policy.lateness))


def restore_event_times(
    results: DataFrame, policy: Policy, *time_cols: str
) -> DataFrame:
    """Reverse the shift applied by ``with_shifted_watermark`` in the given columns of a stream."""
    if not results.isStreaming:
        return results
    shift = _event_time_shift_micros(policy)
    return results.withColumns(
        {name: timestamp_micros(unix_micros(name) - shift) for name in time_cols}
    )


def drop_future_events(messages: DataFrame, policy: Policy) -> DataFrame:
    """Drop streaming events beyond ``policy.max_clock_lead`` so clock skew cannot push the watermark ahead."""
    if policy.max_clock_lead is None or not messages.isStreaming:
        return messages
    return messages.filter(
        col("event_time") <= col("arrived_at") + interval(policy.max_clock_lead)
    )


def is_disallowed(country: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether a country is not in the allowlist (exact match), or null if the country is null."""
    return when(country.isNotNull(), ~country.isin(*policy.allowed_countries))


def detect_geo_violations(
    logins: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert for every login attempt, successful or not, from a disallowed country."""
    violations = logins.filter(is_disallowed(col("geo"), policy))
    return with_labels(violations.select("src_ip", "timestamp", "geo"), GEO_LABELS)


def failed_logins(logins: DataFrame) -> DataFrame:
    """Return logins where ``success`` is false, regardless of event code."""
    return logins.filter("success = false")


def filter_timestamped_failures(logins: DataFrame) -> DataFrame:
    """Return failed logins with a non-null event time, which windowing requires."""
    return filter_not_null(failed_logins(logins), "event_time")


def failure_window(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the sliding ``window`` over ``event_time`` used to count failed logins."""
    duration = format_interval(policy.failure_window)
    slide = format_interval(policy.failure_slide)
    return window("event_time", duration, slide)


def detect_brute_force(logins: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return an alert for every source IP and sliding window that reaches the failure threshold.

    One burst can trigger alerts in several overlapping windows, and null IPs are grouped as one source.
    In streaming, each window is emitted once, when it closes. Counts are combined map-side and the
    window is part of the shuffle key, so a high-volume scanner does not cause skew.
    """
    failures = filter_timestamped_failures(drop_future_events(logins, policy))
    windows = (
        with_shifted_watermark(failures.select("src_ip", "event_time"), policy)
        .groupBy("src_ip", failure_window(policy))
        .agg(count("*").alias("failed_count"))
        .filter(col("failed_count") >= policy.failure_threshold)
        .selectExpr(
            "src_ip",
            "window.start AS start_time",
            "window.end AS end_time",
            "failed_count",
        )
    )
    return with_labels(
        restore_event_times(windows, policy, "start_time", "end_time"),
        BRUTE_FORCE_LABELS,
    )


def rule_matches(
    rule: ProcessRule, parent: Column, child: Column, match_child: bool
) -> Column:
    """Return whether a rule matches the lowercased parent name and child path; null means no match."""
    matches = parent == rule.parent.lower()
    if match_child and rule.child_contains is not None:
        return matches & child.contains(rule.child_contains.lower())
    return matches


def process_classification(
    parent_col: str, path_col: str, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return a struct of ``severity`` and ``mitre_technique`` from the last matching rule."""

    def build_classification(severity: str, technique: str | None) -> Column:
        label = lit(technique).cast("string")
        return struct(lit(severity).alias("severity"), label.alias("mitre_technique"))

    parent = lower(parent_col)
    child = lower(path_col)
    cases_by_priority = (
        when(
            rule_matches(rule, parent, child, policy.match_child),
            build_classification(rule.severity, rule.technique),
        )
        for rule in reversed(policy.process_rules)
    )
    return coalesce(
        *cases_by_priority, build_classification(config.HARMLESS_SEVERITY, None)
    )


def classify_processes(
    processes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    parent_col: str = "ProcessCreator",
    path_col: str = "NewProcessName",
) -> DataFrame:
    """Add ``severity`` and ``mitre_technique`` to process creation events. Matching is case-insensitive."""
    classified = processes.withColumn(
        "_grade", process_classification(parent_col, path_col, policy)
    )
    return classified.select(*processes.columns, "_grade.*")


def filter_alertable_processes(classified: DataFrame) -> DataFrame:
    """Return classified process creation events whose severity is not ``HARMLESS_SEVERITY``."""
    return classified.filter(col("severity") != config.HARMLESS_SEVERITY)


def detect_suspicious_processes(
    processes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert, with the original message fields, for every process creation with elevated severity."""
    return filter_alertable_processes(
        classify_processes(processes.select(*PROCESS_SCHEMA.names), policy)
    )


def filter_rdp_logons(
    logins: DataFrame,
    event_code_col: str = "EventCode",
    logon_type_col: str = "LogonType",
) -> DataFrame:
    """Return RDP logons, identified by event code and logon type. The ``success`` field is ignored."""
    return logins.filter(
        (col(event_code_col) == config.LOGON_CODE)
        & (col(logon_type_col) == config.REMOTE_DESKTOP_LOGON)
    )


def detect_rdp_privilege(
    logins: DataFrame, privileges: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert for every privilege event that closely follows an RDP logon on the same host.

    Host names must match exactly. Both streams are watermarked, so state stays bounded. Live events all
    fall in the current time bucket, and Spark never splits skewed partitions in a stateful join. Streaming
    therefore salts the join key (``lane``): each host's privilege events are hashed across salt buckets,
    and the less frequent logons are replicated to every bucket.
    """
    num_salts = policy.correlation_lanes if logins.isStreaming else 1

    def prepare_join_side(
        messages: DataFrame, time_col: str, salt: Column
    ) -> DataFrame:
        valid_messages = filter_not_null(
            drop_future_events(messages, policy), "ComputerName", "event_time"
        )
        events = valid_messages.select(
            "ComputerName", salt.alias("lane"), col("event_time").alias(time_col)
        )
        return with_shifted_watermark(events, policy, time_col)

    pairs = join_within(
        prepare_join_side(
            filter_rdp_logons(logins), "rdp_time", explode(lit([*range(num_salts)]))
        ),
        prepare_join_side(
            privileges, "priv_time", pmod(F.hash("record_id"), lit(num_salts))
        ),
        ["ComputerName", "lane"],
        "rdp_time",
        "priv_time",
        policy.correlation_range,
    )
    return with_labels(
        restore_event_times(pairs.drop("lane"), policy, "rdp_time", "priv_time"),
        RDP_LABELS,
    )


# Returns a batch or streaming DataFrame with all records of a topic, and possibly those of other topics.
TopicReader = Callable[[str], DataFrame]


def _build_geo_alerts(read: TopicReader, policy: Policy) -> DataFrame:
    return detect_geo_violations(parse_logins(read(config.LOGIN_TOPIC)), policy)


def _build_brute_force_alerts(read: TopicReader, policy: Policy) -> DataFrame:
    return detect_brute_force(
        parse_logins(read(config.LOGIN_TOPIC), mentioning="false"), policy
    )


def _build_process_alerts(read: TopicReader, policy: Policy) -> DataFrame:
    return detect_suspicious_processes(
        parse_processes(read(config.PROCESS_TOPIC)), policy
    )


def _build_rdp_alerts(read: TopicReader, policy: Policy) -> DataFrame:
    privileges = parse_privileges(
        read(policy.correlated_topic), policy.correlated_topic
    )
    logons = parse_logins(read(config.LOGIN_TOPIC), mentioning=config.LOGON_CODE)
    return detect_rdp_privilege(logons, privileges, policy)


# Maps each alert topic to the function that builds its alerts from raw records.
DETECTIONS: dict[str, Callable[[TopicReader, Policy], DataFrame]] = {
    config.GEO_ALERTS: _build_geo_alerts,
    config.BRUTE_FORCE_ALERTS: _build_brute_force_alerts,
    config.PROCESS_ALERTS: _build_process_alerts,
    config.RDP_ALERTS: _build_rdp_alerts,
}
