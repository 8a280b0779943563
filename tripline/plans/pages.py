"""Dashboard pages and metrics, computed from the recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline import config, dashboard
from tripline.sources.tables import read_table


def flag_suspicious_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of every topic as JSON or raw text, and flag the suspicious ones."""
    flagged = dashboard.flag_suspicious(read_table(spark, data_dir, "topic_records"))
    return flagged.select(
        "record_id", "topic", "payload_kind", "severity", "suspicious"
    )


def recent_records(
    spark: SparkSession, data_dir: str, size: int = config.RECENT_RECORDS
) -> DataFrame:
    """Return the latest records per topic, including topics not shown on the dashboard."""
    recent_logs = dashboard.get_recent_logs(
        read_table(spark, data_dir, "topic_records"), size
    )
    return recent_logs.select("topic", "entry_no", "record_id", "arrived_at", "payload")


def dashboard_overview(
    spark: SparkSession, data_dir: str, size: int = config.RECENT_RECORDS
) -> DataFrame:
    """Build the overview page: total and suspicious recent record counts per topic, with grand totals."""
    return dashboard.overview_page(
        read_table(spark, data_dir, "topic_records"), size=size
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, size: int = config.RECENT_RECORDS
) -> DataFrame:
    """Return the topic count and grand totals for the overview page header."""
    dashboard_logs = dashboard.get_dashboard_logs(
        read_table(spark, data_dir, "topic_records"), config.DASHBOARD_TOPICS, size
    )
    return dashboard.overall_summary(
        dashboard.summarize_topics(dashboard_logs, config.DASHBOARD_TOPICS)
    )


def dashboard_topic_feed(
    spark: SparkSession,
    data_dir: str,
    topic: str = config.LOGIN_TOPIC,
    size: int = config.RECENT_RECORDS,
) -> DataFrame:
    """Build a topic page: recent records, newest first, with suspicious flags and the suspicion rate."""
    return dashboard.topic_feed(
        read_table(spark, data_dir, "topic_records"), topic, size=size
    )
