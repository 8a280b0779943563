"""Batch detections over the archive, with alert reporting and triage jobs."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from tripline import detections
from tripline.config import DEFAULT_POLICY, Policy
from tripline.functions.times import (
    DAY,
    MINUTE,
    interval,
    to_micros,
    micros_between,
    utc_day,
)
from tripline.operators.joins import join_within, lookup_table, union_all
from tripline.operators.nearby import summarize_nearby, prefilter_nearby
from tripline.operators.ordered import join_as_of, with_running_totals
from tripline.operators.sessions import sessionize_slots
from tripline.plans.archive import (
    DETECTION_TABLES,
    filter_disallowed_countries,
    filter_remote_logons,
    filter_rule_hits,
    get_unique_failures,
)
from tripline.sources.folders import Folder, materialize, work_folder
from tripline.sources.tables import (
    deduplicate_events,
    filter_not_null,
    on_hosts,
    read_tables,
)
from tripline.sources.versioned import Partitioning, VersionedTable

ALERT_SCHEMA = (
    "alert_type string, severity string, alert_time timestamp, event_id bigint, "
    "privilege_event_id bigint, computer_name string, src_ip string, failed_count bigint"
)
_PROCESS_LABELS = {"alert_type": "process_rule"}
_HOST_ALERT_KINDS = ("geo", "process", "privilege")


def _build_uncorrelated_alerts(
    logins: DataFrame, processes: DataFrame, policy: Policy
) -> DataFrame:
    alert_time = col("event_time").alias("alert_time")
    geo_alerts = deduplicate_events(
        filter_disallowed_countries(logins, policy),
        alert_time,
        "computer_name",
        "src_ip",
    )
    process_alerts = deduplicate_events(
        filter_rule_hits(processes, policy), alert_time, "computer_name", "severity"
    )
    brute_force_alerts = detections.detect_brute_force(
        get_unique_failures(logins, "success"), policy
    )
    return union_all(
        [
            detections.with_labels(geo_alerts, detections.GEO_LABELS),
            detections.with_labels(process_alerts, _PROCESS_LABELS),
            brute_force_alerts.withColumnRenamed("end_time", "alert_time").drop(
                "start_time"
            ),
        ]
    )


def build_archive_alerts(
    logins: DataFrame,
    processes: DataFrame,
    privileges: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the alerts from all four detections in one schema, with nulls where a column does not apply.

    ``alert_time`` is the window end for a brute-force alert and the privilege event time for a correlation.
    """
    pairs = join_within(
        deduplicate_events(
            filter_remote_logons(logins), "computer_name", "src_ip", "event_time"
        ),
        deduplicate_events(on_hosts(privileges), "computer_name", "event_time").toDF(
            "privilege_event_id", "computer_name", "alert_time"
        ),
        ["computer_name"],
        "event_time",
        "alert_time",
        policy.correlation_range,
    )
    correlated_alerts = detections.with_labels(pairs, detections.RDP_LABELS)
    alerts = union_all(
        [_build_uncorrelated_alerts(logins, processes, policy), correlated_alerts]
    )
    return alerts.select(*(column.split()[0] for column in ALERT_SCHEMA.split(", ")))


class AlertTable:
    """Archive alerts, stored by ``alert_day``; those without a time lie in ``alert_day=undated``."""

    def __init__(self, folder: Folder, policy: Policy = DEFAULT_POLICY) -> None:
        day = coalesce(utc_day("alert_time").cast("string"), lit("undated"))
        self._table = VersionedTable(
            folder, ALERT_SCHEMA, Partitioning("alert_day", day)
        )
        self._policy = policy

    def backfill(
        self, logins: DataFrame, processes: DataFrame, privileges: DataFrame
    ) -> None:
        """Overwrite the table with the alerts computed from these events."""
        self._table.replace(
            build_archive_alerts(logins, processes, privileges, self._policy)
        )

    def rerun_day(
        self, day: date, logins: DataFrame, processes: DataFrame, privileges: DataFrame
    ) -> None:
        """Overwrite one day's partition, even with an empty result, reading only the relevant events."""
        start = datetime.combine(day, time(), timezone.utc)
        lookback = max(self._policy.failure_window, self._policy.correlation_range)
        is_in_range = col("event_time").between(start - lookback, start + DAY)
        logs = (log.filter(is_in_range) for log in (logins, processes, privileges))
        alerts = build_archive_alerts(*logs, self._policy).filter(
            utc_day("alert_time") == day
        )
        self._table.replace(alerts, only=[day.isoformat()])

    def read(self) -> DataFrame:
        """Return the stored alerts."""
        return self._table.read()


def alert_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all four detections over the archive, or one day of it, and store their alerts."""
    table = AlertTable(work_folder(spark, work_dir) / "alerts", policy)
    logs = read_tables(spark, data_dir, *DETECTION_TABLES)
    if day is None:
        table.backfill(*logs)
    else:
        table.rerun_day(day, *logs)
    return table.read()


def _count_correlations(
    logins: DataFrame, privileges: DataFrame, policy: Policy
) -> DataFrame:
    """Count correlation ``alerts`` per logon and day without generating the event pairs."""
    event_time = col("event_time")
    max_delay = policy.correlation_range
    days_in_range = sequence(
        utc_day(event_time), utc_day(event_time + interval(max_delay))
    )
    logons = deduplicate_events(
        filter_remote_logons(logins), "computer_name", "src_ip", event_time
    )
    privilege_events = deduplicate_events(
        on_hosts(privileges), "computer_name", event_time
    )
    alert_counts = summarize_nearby(
        logons.withColumn("alert_day", explode(days_in_range)),
        privilege_events.withColumn("alert_day", utc_day(event_time)),
        ["computer_name", "alert_day"],
        timedelta(0),
        max_delay,
        counts="alerts",
    )
    return detections.with_labels(
        alert_counts.filter("alerts > 0"), detections.RDP_LABELS
    )


def build_alert_cube(
    logins: DataFrame,
    processes: DataFrame,
    privileges: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count alerts, distinct hosts and distinct sources for every grouping set of day, type and severity.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (day = 4, type = 2, severity = 1), which
    distinguishes a subtotal from a null day.
    """
    dimensions = ["alert_day", "alert_type", "severity"]
    uncorrelated_alerts = _build_uncorrelated_alerts(
        logins, processes, policy
    ).withColumns({"alert_day": utc_day("alert_time"), "alerts": lit(1)})
    # Unpivot hosts and sources into separate rows, so that each is pre-aggregated before the cube
    # expansion. Alerts are counted on the host rows only.
    entity_counts = (
        union_all(
            [uncorrelated_alerts, _count_correlations(logins, privileges, policy)]
        )
        .selectExpr(
            *dimensions,
            "stack(2, true, computer_name, alerts, false, src_ip, 0L) AS (is_host, party, alerts)",
        )
        .groupBy(*dimensions, "is_host", "party")
        .agg(F.sum("alerts").alias("alerts"))
    )
    level = col("rollup_level")
    is_host = col("is_host")
    masked_dimensions = {
        name: when(level.bitwiseAND(bit) == 0, col(name))
        for name, bit in zip(dimensions, (4, 2, 1))
    }
    return (
        entity_counts.withColumn("rollup_level", explode(lit(list(range(8)))))
        .withColumns(masked_dimensions)
        .groupBy(level, *dimensions, is_host, "party")
        .agg(F.sum("alerts").alias("alerts"))
        .groupBy(level, *dimensions)
        .agg(
            F.sum("alerts").alias("alerts"),
            count_if(is_host & isnotnull("party")).alias("hosts"),
            count_if(~is_host & isnotnull("party")).alias("sources"),
        )
    )


def alert_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report alert volume by day, type and severity, with the hosts and sources affected."""
    return build_alert_cube(*read_tables(spark, data_dir, *DETECTION_TABLES), policy)


def build_host_alerts(
    logins: DataFrame,
    processes: DataFrame,
    privileges: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per alerting event on a host, with its ``kind`` and ``severity``.

    A privilege event counts as one alert, regardless of how many remote logons precede it.
    """
    host_time_cols = ("computer_name", "event_time")
    escalations = join_as_of(
        deduplicate_events(on_hosts(privileges), *host_time_cols),
        filter_remote_logons(logins).select(*host_time_cols).distinct(),
        ["computer_name"],
        "event_time",
        "logon",
    ).filter(
        micros_between("logon.event_time", "event_time")
        <= to_micros(policy.correlation_range)
    )
    geo_alerts = deduplicate_events(
        filter_disallowed_countries(on_hosts(logins), policy), *host_time_cols
    )
    alerts_by_kind = (
        detections.with_labels(geo_alerts, detections.GEO_LABELS),
        deduplicate_events(
            filter_rule_hits(on_hosts(processes), policy), *host_time_cols, "severity"
        ),
        detections.with_labels(escalations, detections.RDP_LABELS),
    )
    return union_all(
        alerts.select(*host_time_cols, lit(kind).alias("kind"), "severity")
        for kind, alerts in zip(_HOST_ALERT_KINDS, alerts_by_kind)
    )


def rank_hosts(alerts: DataFrame) -> DataFrame:
    """Rank hosts by critical, then high alert counts; tied hosts share a ``risk_rank``.

    Ranks are computed on a histogram of the two counts to avoid a global sort of the hosts.
    """
    score_cols = ["critical_alerts", "high_alerts"]
    hosts = materialize(
        alerts.groupBy("computer_name").agg(
            count_if(col("severity") == "critical").alias("critical_alerts"),
            count_if(col("severity") == "high").alias("high_alerts"),
            sum(
                F.max((col("kind") == kind).cast("int")) for kind in _HOST_ALERT_KINDS
            ).alias("alert_kinds"),
            F.max("event_time").alias("last_alert"),
        )
    )
    histogram = (
        hosts.groupBy(*score_cols)
        .agg(F.count("*").alias("tied"))
        .selectExpr("*", "-critical_alerts AS major", "-high_alerts AS minor")
    )
    cumulative_counts = with_running_totals(
        histogram, [], ["major", "minor"], so_far=(F.sum, col("tied"))
    )
    ranks = cumulative_counts.selectExpr(*score_cols, "so_far - tied + 1 AS risk_rank")
    return hosts.join(lookup_table(ranks), score_cols).select(
        *hosts.columns, "risk_rank"
    )


def host_risk_ranking(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank hosts for triage by the severity and number of their alerts."""
    return rank_hosts(
        build_host_alerts(*read_tables(spark, data_dir, *DETECTION_TABLES), policy)
    )


def group_into_incidents(alerts: DataFrame, gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Group each host's alerts into incidents; more than ``gap`` of inactivity starts a new one."""
    counts = {
        f"{kind}_alerts": count_if(col("kind") == kind) for kind in _HOST_ALERT_KINDS
    }
    slot_aggregates = (count.alias(name) for name, count in counts.items())
    return (
        sessionize_slots(
            alerts, ["computer_name"], "event_time", "event_time", gap, *slot_aggregates
        )
        .groupBy("computer_name", "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .drop("session_no")
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group each host's alerts into incidents, so that analysts can review them as a single case."""
    return group_into_incidents(
        build_host_alerts(*read_tables(spark, data_dir, *DETECTION_TABLES), policy)
    )


def summarize_critical_alert_context(
    logins: DataFrame,
    processes: DataFrame,
    privileges: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    within: timedelta = 10 * MINUTE,
) -> DataFrame:
    """For each critical process alert, count other events on its host up to ``within`` before or after."""
    host_time_cols = ("computer_name", "event_time")
    outcome = when(col("success"), "successful_logins").otherwise("failed_logins")
    logs = (
        (filter_not_null(logins, "success"), outcome),
        (privileges, lit("privilege_count")),
        (processes, lit("other_processes")),
    )
    events = union_all(
        on_hosts(log).select("event_id", *host_time_cols, category.alias("tally"))
        for log, category in logs
    )
    alerts = materialize(
        deduplicate_events(
            filter_rule_hits(processes, policy).filter("severity = 'critical'"),
            *host_time_cols,
        )
    )
    range_args = (["computer_name"], -within, within)
    categories = (
        "failed_logins",
        "successful_logins",
        "privilege_count",
        "other_processes",
    )
    count_conditions = {name: col("tally") == name for name in categories}
    context_counts = summarize_nearby(
        alerts,
        materialize(prefilter_nearby(events, alerts, *range_args).distinct()),
        *range_args,
        count_conditions,
    )
    # An alert with a host and a timestamp is included in its own count, so subtract it.
    return context_counts.withColumn(
        "other_processes", greatest(col("other_processes") - 1, lit(0))
    )


def alert_context(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize other host activity within ten minutes of each critical process alert."""
    return summarize_critical_alert_context(
        *read_tables(spark, data_dir, *DETECTION_TABLES), policy
    )
