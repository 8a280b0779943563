"""Streams that refine login alerts: throttling, attack sessionization and distributed attack detection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tripline import detections
from tripline.config import DEFAULT_POLICY, LOGIN_TOPIC, Policy
from tripline.functions.times import MINUTE, to_micros, micros_between, time_bucket
from tripline.operators.joins import join_null_safe, lookup_table, union_all
from tripline.operators.sessions import sessionize_slots, throttle_timestamps
from tripline.sources.messages import parse_logins
from tripline.sources.tables import filter_not_null
from tripline.sources.topics import ARRIVAL_ORDER
from tripline.streaming.context import StreamContext, await_all
from tripline.streaming.folds import StatefulProcessor, start_stateful_stream

THROTTLED_ALERT_SCHEMA = "record_id bigint, src_ip string, geo string, arrived_at timestamp, suppressed_before bigint"
ATTACK_SESSION_SCHEMA = (
    "src_ip string, first_failure timestamp, last_failure timestamp, failed_count bigint, "
    "hosts bigint"
)
DISTRIBUTED_ATTACK_SCHEMA = (
    "computer_name string, start_time timestamp, end_time timestamp, sources bigint, "
    "failed_count bigint"
)


@dataclass(frozen=True)
class AlertThrottle(StatefulProcessor):
    """Emits an alert for a source IP only if at least ``wait`` has passed since its previous alert.

    Each source IP in the state is unioned into the batch as one row, timestamped at its last alert,
    that counts that alert and all violations suppressed since. This row sorts first, so throttling
    carries across batches. The ``clock`` column is the arrival time, clamped so that it never
    precedes an alert from an earlier batch.
    """

    wait: timedelta
    state_schema = "src_ip string, clock timestamp, violations bigint"

    def ledger(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Return each alert with the number of ``violations`` from that alert up to the next."""
        clamped_time = greatest("arrived_at", state.agg(F.max("clock")).scalar())
        violations = union_all(
            [batch.withColumns({"clock": clamped_time, "violations": lit(1)}), state]
        )
        clock = col("clock")
        weight = col("violations")
        slot = time_bucket("clock", self.wait).alias("slot")
        alert_times = throttle_timestamps(
            violations, ["src_ip"], "clock", self.wait
        ).select("src_ip", slot, clock.alias("due"))
        is_before_alert = clock < col("due")
        is_alert_time = clock == col("due")
        # Each time bucket is as long as the throttle interval, so it contains at most one alert.
        slots = (
            join_null_safe(
                violations.select("*", slot),
                lookup_table(alert_times),
                ["src_ip", "slot"],
                "left",
            )
            .groupBy("src_ip", "slot")
            .agg(
                F.sum(weight).alias("in_slot"),
                F.sum(when(is_before_alert, weight).otherwise(0)).alias("ahead"),
                F.min(when(is_alert_time, struct(*ARRIVAL_ORDER, "geo", clock))).alias(
                    "alert"
                ),
            )
        )
        latest_first_window = Window.partitionBy("src_ip").orderBy(desc("slot"))
        count_since_alert = col("onward")
        return (
            slots.withColumn(
                "onward", F.sum("in_slot").over(latest_first_window) - col("ahead")
            )
            .filter("alert IS NOT NULL")
            .select(
                "alert.record_id",
                "src_ip",
                "alert.geo",
                "alert.arrived_at",
                "alert.clock",
                (
                    lead(count_since_alert).over(latest_first_window)
                    - count_since_alert
                    - 1
                ).alias("suppressed_before"),
                (
                    count_since_alert
                    - lag(count_since_alert, default=0).over(latest_first_window)
                ).alias("violations"),
            )
        )

    def output(self, ledger: DataFrame) -> DataFrame:
        """Return the alerts that are new in this batch."""
        return (
            filter_not_null(ledger, "record_id")
            .drop("clock", "violations")
            .fillna(0, ["suppressed_before"])
        )

    def state(self, ledger: DataFrame) -> DataFrame:
        """Return the source IPs that are still throttled or have suppressed violations to report."""
        age = micros_between("clock", ledger.agg(F.max("clock")).scalar())
        return (
            ledger.groupBy("src_ip")
            .agg(
                F.max("clock").alias("clock"),
                max_by("violations", "clock").alias("violations"),
            )
            .filter((col("violations") > 1) | (age < to_micros(self.wait)))
        )


def start_geo_throttle(
    context: StreamContext,
    policy: Policy = DEFAULT_POLICY,
    throttle_interval: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Append throttled location alerts to the table ``throttled_alerts``."""
    logins = parse_logins(context.subscribe(LOGIN_TOPIC))
    disallowed_logins = logins.filter(detections.is_disallowed(col("geo"), policy))
    violations = disallowed_logins.select("src_ip", "geo", *ARRIVAL_ORDER)
    return start_stateful_stream(
        context, "throttled_alerts", violations, AlertThrottle(throttle_interval)
    )


def geo_alert_throttle_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit at most one location alert per source IP every ten minutes, and count suppressed violations."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_geo_throttle(context, policy)])
    return context.read("throttled_alerts", THROTTLED_ALERT_SCHEMA)


@dataclass(frozen=True)
class AttackSessionizer(StatefulProcessor):
    """Sessionizes failed logins by source IP and emits each session once it can no longer be extended.

    A gap longer than the policy's failure window ends a session. Open sessions are stored as one
    row per targeted host, so a continuous scanner neither produces an oversized row nor requires
    storing every failure.
    """

    policy: Policy
    state_schema = (
        "src_ip string, first_failure timestamp, last_failure timestamp, host string, "
        "failed_count bigint"
    )

    def _is_closed(self, sessions: DataFrame) -> Column:
        # The session with the latest failure is always open, so the state retains the max event time.
        age = micros_between(
            "last_failure", sessions.agg(F.max("last_failure")).scalar()
        )
        return (
            age >= to_micros(self.policy.failure_window + self.policy.lateness)
        ).eqNullSafe(True)

    def ledger(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Merge new failures with open sessions and count them per session and host, dropping late events."""
        gap = self.policy.failure_window
        spans = union_all([batch.filter(~self._is_closed(state)), state])
        session_window = Window.partitionBy("src_ip", "session_no")
        sessions = sessionize_slots(
            spans, ["src_ip"], "first_failure", "last_failure", gap
        ).select(
            "src_ip",
            "slot",
            F.min("start_time").over(session_window).alias("first_failure"),
            F.max("end_time").over(session_window).alias("last_failure"),
        )
        slot = time_bucket("first_failure", gap).alias("slot")
        failures = spans.select("src_ip", slot, "host", "failed_count")
        return (
            join_null_safe(failures, sessions, ["src_ip", "slot"])
            .groupBy("src_ip", "first_failure", "last_failure", "host")
            .agg(F.sum("failed_count").alias("failed_count"))
        )

    def output(self, ledger: DataFrame) -> DataFrame:
        """Return the newly closed sessions that meet the failure threshold."""
        return (
            ledger.filter(self._is_closed(ledger))
            .groupBy("src_ip", "first_failure", "last_failure")
            .agg(
                F.sum("failed_count").alias("failed_count"),
                count("host").alias("hosts"),
            )
            .filter(col("failed_count") >= self.policy.failure_threshold)
        )

    def state(self, ledger: DataFrame) -> DataFrame:
        """Return the sessions that are still open."""
        return ledger.filter(~self._is_closed(ledger))


def start_attack_sessions(
    context: StreamContext, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Append each closed session of failed logins to the table ``attack_sessions``."""
    logins = parse_logins(context.subscribe(LOGIN_TOPIC), mentioning="false")
    failures = detections.filter_timestamped_failures(
        detections.drop_future_events(logins, policy)
    ).selectExpr(
        "src_ip",
        "event_time AS first_failure",
        "event_time AS last_failure",
        "ComputerName AS host",
        "1L AS failed_count",
    )
    return start_stateful_stream(
        context, "attack_sessions", failures, AttackSessionizer(policy)
    )


def attack_session_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report each session of failed logins once, when it closes, instead of once per window."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_attack_sessions(context, policy)])
    return context.read("attack_sessions", ATTACK_SESSION_SCHEMA)


def detect_distributed_brute_force(
    logins: DataFrame, min_sources: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the windows in which a host has failed logins from at least ``min_sources`` distinct IPs.

    Supports batch and streaming input. Two chained aggregations give an exact distinct count
    without storing a set of IPs per host.
    """
    timestamped_failures = detections.filter_timestamped_failures(
        detections.drop_future_events(logins, policy)
    )
    failures = filter_not_null(
        timestamped_failures, "ComputerName", "src_ip"
    ).selectExpr("ComputerName AS computer_name", "src_ip", "event_time")
    attacks = (
        detections.with_shifted_watermark(failures, policy)
        .groupBy("computer_name", "src_ip", detections.failure_window(policy))
        .count()
        .groupBy("computer_name", "window")
        .agg(count("*").alias("sources"), F.sum("count").alias("failed_count"))
        .filter(col("sources") >= min_sources)
        .selectExpr(
            "computer_name",
            "window.start AS start_time",
            "window.end AS end_time",
            "sources",
            "failed_count",
        )
    )
    return detections.restore_event_times(attacks, policy, "start_time", "end_time")


def start_distributed_attacks(
    context: StreamContext, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Append each closed window of a distributed attack to the table ``distributed_attacks``."""
    logins = parse_logins(context.subscribe(LOGIN_TOPIC), mentioning="false")
    return context.append(
        "distributed_attacks", detect_distributed_brute_force(logins, policy=policy)
    )


def distributed_brute_force_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Alert on concurrent failed logins to one host from many IPs, which per-IP rules miss."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_distributed_attacks(context, policy)])
    return context.read("distributed_attacks", DISTRIBUTED_ATTACK_SCHEMA)
