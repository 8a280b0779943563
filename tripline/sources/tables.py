"""Schemas and readers for the recorded topics, the event archive and its reference tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from tripline.sources.folders import Folder

_BASE_EVENT_SCHEMA = "event_id bigint, arrived_at timestamp, event_code string"
_TIMED_EVENT_SCHEMA = f"{_BASE_EVENT_SCHEMA}, event_time timestamp, event_type string"

TABLE_SCHEMAS = {
    "topic_records": (
        "record_id bigint, topic string, partition_no int, offset_no bigint, "
        "arrived_at timestamp, payload string"
    ),
    "login_events": (
        f"{_TIMED_EVENT_SCHEMA}, computer_name string, src_ip string, geo string, success boolean, "
        "logon_type string"
    ),
    "process_events": (
        f"{_TIMED_EVENT_SCHEMA}, computer_name string, new_process_name string, process_creator string, "
        "process_command_line string"
    ),
    "privilege_events": (
        f"{_TIMED_EVENT_SCHEMA}, computer_name string, account_names array<string>, privilege_name string"
    ),
    "account_events": (
        f"{_TIMED_EVENT_SCHEMA}, computer_name string, new_account_name string, account_privileges string"
    ),
    "install_events": f"{_TIMED_EVENT_SCHEMA}, security_id string, account_name string, service_name string",
    "registry_events": (
        f"{_BASE_EVENT_SCHEMA}, event_type string, account_name string, object_name string, "
        "operation_type string"
    ),
    "analyst_verdicts": (
        "verdict_id bigint, event_kind string, event_id bigint, malicious boolean, "
        "decided_at timestamp"
    ),
    "host_inventory": "computer_name string, ip_address string, host_role string",
    "ip_ranges": "range_id bigint, first_ip bigint, last_ip bigint, country string",
    "process_rules": (
        "rule_no bigint, parent_name string, child_contains string, severity string, "
        "technique string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: all existing files in the first batch, then new files as they arrive."""
    return Folder(spark, table_path(data_dir, name)).stream(TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given columns from an archive table, with one row per event.

    Rows with the same ID are exact duplicates. Projecting first reduces the shuffle size, and
    map-side aggregation removes duplicates regardless of their number.
    """
    return events.select("event_id", *columns).distinct()


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(all_not_null(*columns))


def on_hosts(events: DataFrame) -> DataFrame:
    """Filter archive events to those with a non-null host and event time."""
    return filter_not_null(events, "computer_name", "event_time")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small configuration DataFrame from literals, so reading it needs no Python worker."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
