"""Land raw records as typed tables and quarantine invalid records."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    posexplode_outer,
    when,
)

from tripline import config
from tripline.functions.payloads import is_json, json_elements, json_string
from tripline.sources import messages
from tripline.sources.folders import save_snapshot, work_folder
from tripline.sources.tables import read_table


def privilege_accounts(records: DataFrame) -> DataFrame:
    """Explode privilege messages into one row per account, with a 1-based ``account_no``.

    A string is treated as a single-element array. A message with no accounts yields one row numbered 0.
    """
    account_field = col("AccountName")
    accounts = coalesce(
        json_elements(account_field), array_compact(array(json_string(account_field)))
    )
    return (
        messages.parse_privileges(records)
        .filter("is_object")
        .select("*", posexplode_outer(accounts).alias("position", "account_name"))
        .selectExpr(
            "record_id",
            "coalesce(position + 1, 0) AS account_no",
            "account_name",
            "ComputerName AS computer_name",
            "Privilege AS privilege_name",
            "event_time",
        )
    )


def land_privilege_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write privilege messages to a table with one row per message and account."""
    accounts = privilege_accounts(read_table(spark, data_dir, "topic_records"))
    return save_snapshot(work_folder(spark, work_dir) / "privilege_accounts", accounts)


def validate_records(records: DataFrame) -> DataFrame:
    """Return event topic records with ``reason`` set to the first failed check, or null if valid."""
    topic, payload = col("topic"), col("payload")

    def get_topics_with_field(field: str) -> list[str]:
        return [
            name
            for name, schema in messages.TOPIC_SCHEMAS.items()
            if field in schema.names
        ]

    has_valid_code = reduce(
        operator.or_,
        (
            (topic == name) & col("EventCode").isin(*codes)
            for name, codes in config.EVENT_CODES.items()
        ),
    )
    reason = (
        when(payload.isNull() | (payload == ""), "empty")
        .when(
            ~col("is_object"),
            when(is_json(payload), "not_object").otherwise("not_json"),
        )
        .when(~has_valid_code.eqNullSafe(True), "bad_code")
        .when(
            isnull("event_time") & topic.isin(get_topics_with_field("timestamp")),
            "bad_time",
        )
        .when(
            isnull("ComputerName") & topic.isin(get_topics_with_field("ComputerName")),
            "no_host",
        )
    )
    events = records.filter(topic.isin(*config.EVENT_TOPICS))
    # Parse every declared field so that anything a detection would fail to parse is caught here.
    declared_fields = messages.combined_schema(*config.EVENT_TOPICS).names
    parsed = messages.parse_messages(events, messages.message_schema(*declared_fields))
    return messages.with_event_time(parsed).select(
        *records.columns, reason.alias("reason")
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine records that the detections would silently miss, and return them with the reason.

    A single pass writes the ``outcome=quarantined`` and ``outcome=accepted`` partitions, so each
    record lands in exactly one of them, with its source topic, partition and offset.
    """
    outcome = when(isnull("reason"), "accepted").otherwise("quarantined")
    validated = validate_records(read_table(spark, data_dir, "topic_records"))
    output_dir = work_folder(spark, work_dir) / "checked_records"
    snapshot = save_snapshot(
        output_dir, validated.withColumn("outcome", outcome), "outcome"
    )
    return snapshot.filter("outcome = 'quarantined'").select(
        "record_id", "topic", "reason", "payload"
    )
