"""Streaming service that runs four detections on raw topics and publishes JSON to alert topics."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripline import config, dashboard
from tripline.config import DEFAULT_POLICY, Policy
from tripline.detections import DETECTIONS
from tripline.functions.payloads import MICROSECOND_TIMESTAMP_FORMAT
from tripline.operators.joins import union_all
from tripline.sources.alert_sinks import AlertSink, FileAlertSink, decode_alerts
from tripline.sources.tables import read_table
from tripline.streaming.context import StreamContext, await_all


def start_detection(
    context: StreamContext,
    sink: AlertSink,
    alert_topic: str,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start the detection query that publishes to ``alert_topic``, using its own checkpoint."""
    alerts = DETECTIONS[alert_topic](context.subscribe, policy)
    return context.start(alert_topic, sink.writer(alerts, alert_topic))


def start_detections(
    context: StreamContext, sink: AlertSink, policy: Policy = DEFAULT_POLICY
) -> Iterator[StreamingQuery]:
    """Return an iterator that lazily starts each detection query."""
    return (start_detection(context, sink, topic, policy) for topic in DETECTIONS)


def run_detections(
    context: StreamContext, sink: AlertSink, policy: Policy = DEFAULT_POLICY
) -> None:
    """Run all detections concurrently and await termination. If one fails, stop all and raise."""
    await_all(start_detections(context, sink, policy))


def _run_and_decode_detection(
    context: StreamContext, alert_topic: str, policy: Policy
) -> DataFrame:
    """Run one detection and decode its alerts, preserving microsecond timestamp precision."""
    sink = FileAlertSink(context.outputs.path, MICROSECOND_TIMESTAMP_FORMAT)
    alerts = DETECTIONS[alert_topic](context.subscribe, policy)
    await_all([context.start(alert_topic, sink.writer(alerts, alert_topic))])
    return decode_alerts(
        sink.published(alerts.sparkSession, alert_topic), alerts.schema
    )


def geo_alert_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish an alert for every login attempt from a country outside the allow-list."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    return _run_and_decode_detection(context, config.GEO_ALERTS, policy)


def brute_force_alert_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish an alert when an IP address has at least five failed logins within two minutes."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    return _run_and_decode_detection(context, config.BRUTE_FORCE_ALERTS, policy)


def process_alert_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish alerts for process starts rated above low severity by ordered parent-process rules."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    return _run_and_decode_detection(context, config.PROCESS_ALERTS, policy)


def rdp_privilege_alert_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish an alert when a privilege event follows an RDP logon within ten minutes."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    return _run_and_decode_detection(context, config.RDP_ALERTS, policy)


def rdp_process_alert_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish an alert for every process start within ten minutes of an RDP logon."""
    process_policy = replace(policy, correlated_topic=config.PROCESS_TOPIC)
    return rdp_privilege_alert_stream(spark, data_dir, work_dir, process_policy)


def detection_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all four detections and return every published message with its topic.

    Processing a backlog takes time, so the service then restarts once from its checkpoints to
    pick up records that arrived during the first run.
    """
    context = StreamContext.recorded(spark, data_dir, work_dir)
    sink = FileAlertSink(context.outputs.path)
    run_detections(context, sink, policy)
    run_detections(context, sink, policy)
    return union_all(sink.published(spark, topic) for topic in DETECTIONS)


def logs_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    topics: Collection[str] = config.EVENT_TOPICS + config.ALERT_TOPICS,
) -> DataFrame:
    """Run all detections, read back the published alerts, and summarize logs and alerts per topic.

    Alert topic counts include only alerts published by this service, not those relayed from
    other sites.
    """
    context = StreamContext.recorded(spark, data_dir, work_dir)
    sink = FileAlertSink(context.outputs.path)
    run_detections(context, sink, policy)
    logs = read_table(spark, data_dir, "topic_records").filter(
        ~col("topic").isin(*DETECTIONS)
    )
    alerts = union_all(sink.published(spark, topic) for topic in DETECTIONS)
    flagged_dfs = [
        dashboard.flag_suspicious(logs),
        alerts.withColumn("suspicious", lit(True)),
    ]
    summary = dashboard.summarize_topics(union_all(flagged_dfs), topics)
    return summary.withColumn("suspicion_rate", dashboard.suspicion_rate())
