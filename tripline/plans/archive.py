"""Common filters and transformations of archive events, shared by the batch jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from tripline import detections
from tripline.config import DEFAULT_POLICY, Policy
from tripline.sources.tables import deduplicate_events, on_hosts

# Archive tables with timestamped events, keyed by event kind.
TIMED_TABLES = {
    "login": "login_events",
    "process": "process_events",
    "privilege": "privilege_events",
    "account": "account_events",
    "install": "install_events",
}
ARCHIVE_TABLES = TIMED_TABLES | {"registry": "registry_events"}
# The tables that the four detections read.
DETECTION_TABLES = ("login_events", "process_events", "privilege_events")


def event_host(kind: str) -> Column:
    """Return the host column for an event kind; installs use ``account_name`` and registry events get null."""
    if kind == "registry":
        return lit(None).cast("string")
    return col("account_name" if kind == "install" else "computer_name")


def get_unique_failures(logins: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated failed logins with ``src_ip``, ``event_time`` and any additional ``columns``."""
    return deduplicate_events(
        detections.filter_timestamped_failures(logins), "src_ip", "event_time", *columns
    )


def filter_remote_logons(logins: DataFrame) -> DataFrame:
    """Return remote desktop logons that have a host and a timestamp."""
    return detections.filter_rdp_logons(on_hosts(logins), "event_code", "logon_type")


def filter_disallowed_countries(
    logins: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return logins from countries that the policy does not allow."""
    return logins.filter(detections.is_disallowed(col("geo"), policy))


def with_process_severity(
    processes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``severity`` and ``mitre_technique`` that the rules assign to each process start."""
    return detections.classify_processes(
        processes, policy, "process_creator", "new_process_name"
    )


def filter_rule_hits(
    processes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return process starts that the rules alert on."""
    return detections.filter_alertable_processes(
        with_process_severity(processes, policy)
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict as ``label`` for each ``event_kind`` and ``event_id``."""
    latest = max_by("malicious", struct("decided_at", "verdict_id"))
    return (
        verdicts.filter("malicious IS NOT NULL")
        .groupBy("event_kind", "event_id")
        .agg(latest.alias("label"))
    )


def get_event_labels(verdicts: DataFrame, event_kind: str) -> DataFrame:
    """Return ``event_id`` and ``label`` for events of the given kind."""
    return (
        get_latest_verdicts(verdicts)
        .filter(col("event_kind") == event_kind)
        .drop("event_kind")
    )
