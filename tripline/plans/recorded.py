"""Run parsers and detections as batch queries over the recorded topics.

These queries show which alerts would have fired, without checkpoints or sinks. They also cover the
most recent minutes, for which a streaming query would not yet have emitted results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripline import detections
from tripline.config import DEFAULT_POLICY, Policy
from tripline.operators.joins import union_all
from tripline.sources import messages
from tripline.sources.alert_sinks import encode_alerts
from tripline.sources.tables import read_table


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def login_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each login topic record into its eight fields and event time."""
    logins = messages.parse_logins(_read_topic_records(spark, data_dir))
    return logins.select("record_id", *messages.LOGIN_SCHEMA.names, "event_time")


def process_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each process topic record into its seven fields and event time."""
    processes = messages.parse_processes(_read_topic_records(spark, data_dir))
    return processes.select("record_id", *messages.PROCESS_SCHEMA.names, "event_time")


def privilege_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each privilege topic record into its six string fields and event time."""
    return (
        messages.parse_privileges(_read_topic_records(spark, data_dir))
        .withColumn("AccountName", col("AccountName.text"))
        .select("record_id", *messages.PRIVILEGE_SCHEMA.names, "event_time")
    )


def failed_login_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages for failed logins."""
    failures = detections.failed_logins(login_messages(spark, data_dir))
    return failures.select("record_id", "ComputerName", "src_ip", "event_time")


def rdp_logon_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages for RDP logons."""
    logons = detections.filter_rdp_logons(login_messages(spark, data_dir))
    return logons.selectExpr(
        "record_id", "ComputerName", "src_ip", "event_time AS rdp_time"
    )


def classified_process_messages(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all process messages, including benign ones, with their severity and MITRE technique."""
    classified = detections.classify_processes(
        process_messages(spark, data_dir), policy
    )
    return classified.select(
        "record_id", "ProcessCreator", "severity", "mitre_technique"
    )


def geo_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts for recorded logins from disallowed countries."""
    return detections.detect_geo_violations(login_messages(spark, data_dir), policy)


def brute_force_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts for all recorded brute-force windows, including those still open."""
    return detections.detect_brute_force(login_messages(spark, data_dir), policy)


def process_rule_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts for recorded process launches that the rules classify above low severity."""
    return detections.detect_suspicious_processes(
        process_messages(spark, data_dir), policy
    )


def rdp_privilege_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts for recorded privilege events that occur shortly after an RDP logon."""
    privileges = messages.parse_privileges(
        _read_topic_records(spark, data_dir), policy.correlated_topic
    )
    return detections.detect_rdp_privilege(
        login_messages(spark, data_dir), privileges, policy
    )


def alert_messages(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Dry-run the detection service and return the topic and JSON message of every alert."""
    records = _read_topic_records(spark, data_dir)
    return union_all(
        encode_alerts(detect(lambda _: records, policy)).select(
            lit(topic).alias("topic"), "value"
        )
        for topic, detect in detections.DETECTIONS.items()
    )
