"""Streams that land raw records as tables, so downstream jobs need not parse or deduplicate them again."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lag,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tripline import config
from tripline.functions.payloads import json_elements
from tripline.functions.times import (
    MINUTE,
    interval,
    to_micros,
    micros_between,
    time_bucket,
    utc_day,
)
from tripline.operators.joins import prefilter, union_all
from tripline.sources import messages
from tripline.sources.tables import filter_not_null
from tripline.sources.topics import ARRIVAL_ORDER
from tripline.streaming.context import StreamContext, await_all
from tripline.streaming.folds import ExpiringStateProcessor, start_expiring_state_stream

LANDED_LOGIN_SCHEMA = (
    "record_id bigint, event_code string, time_text string, event_type string, "
    "computer_name string, src_ip string, geo string, success boolean, logon_type string, "
    "event_time timestamp, arrival_day date"
)
COMMON_EVENT_SCHEMA = (
    "record_id bigint, event_code string, event_time timestamp, time_is_arrival boolean, "
    "computer_name string, subject string, detail string, topic string, arrival_day date"
)
DEDUPLICATED_RECORD_SCHEMA = (
    "record_id bigint, topic string, arrived_at timestamp, payload string"
)

# Per-topic mapping of source fields to the common columns.
_COMMON_COLUMNS = ("computer_name", "subject", "detail")
_COMMON_FIELDS_BY_TOPIC = {
    config.LOGIN_TOPIC: ("ComputerName", "src_ip", "geo"),
    config.PROCESS_TOPIC: ("ComputerName", "ProcessCreator", "NewProcessName"),
    config.PRIVILEGE_TOPIC: ("ComputerName", "first_account", "Privilege"),
    config.ACCOUNT_TOPIC: ("ComputerName", "new_account_name", "Privileges"),
    config.INSTALL_TOPIC: ("AccountName", "Security ID", "ServiceName"),
    config.REGISTRY_TOPIC: (None, "Account Name", "Object Name"),
}


def start_login_landing(context: StreamContext) -> Iterator[StreamingQuery]:
    """Write parsed login messages to ``logins``, and invalid records unchanged to ``rejected_logins``."""
    records = context.subscribe(config.LOGIN_TOPIC).withColumn(
        "arrival_day", utc_day("arrived_at")
    )
    logins = messages.parse_logins(records)
    valid = logins.filter("is_object").selectExpr(
        "record_id",
        "EventCode AS event_code",
        "timestamp AS time_text",
        "event_type",
        "ComputerName AS computer_name",
        "src_ip",
        "geo",
        "success",
        "LogonType AS logon_type",
        "event_time",
        "arrival_day",
    )
    rejected = logins.filter("NOT is_object").select(*records.columns)
    yield context.append("logins", valid, "arrival_day")
    yield context.append("rejected_logins", rejected, "arrival_day")


def land_login_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the raw login topic as a typed table, partitioned by arrival day."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all(start_login_landing(context))
    return context.read("logins", LANDED_LOGIN_SCHEMA).drop("arrival_day")


def normalize_events(records: DataFrame) -> DataFrame:
    """Parse messages from all six event topics into a common schema in a single pass.

    Events without an event time fall back to their arrival time and are flagged with ``time_is_arrival``.
    """
    topic = col("topic")

    def build_common_column(index: int) -> Column:
        field_by_topic = {
            name: fields[index] for name, fields in _COMMON_FIELDS_BY_TOPIC.items()
        }
        return coalesce(
            *(
                when(topic == name, col(field))
                for name, field in field_by_topic.items()
                if field
            )
        )

    accounts = json_elements(col("AccountName"))
    account_text = col("AccountName.text")
    first_account = when(accounts.isNotNull(), get(accounts, 0)).otherwise(account_text)
    parsed = messages.parse_messages(
        records.filter(topic.isin(*_COMMON_FIELDS_BY_TOPIC)),
        messages.combined_schema(*_COMMON_FIELDS_BY_TOPIC),
    )
    return (
        messages.with_event_time(parsed.filter("is_object"))
        .withColumns({"first_account": first_account, "AccountName": account_text})
        .select(
            "record_id",
            "topic",
            col("EventCode").alias("event_code"),
            coalesce("event_time", "arrived_at").alias("event_time"),
            isnull("event_time").alias("time_is_arrival"),
            *(
                build_common_column(index).alias(name)
                for index, name in enumerate(_COMMON_COLUMNS)
            ),
            utc_day("arrived_at").alias("arrival_day"),
        )
    )


def start_event_landing(context: StreamContext) -> StreamingQuery:
    """Land all event topics in the table ``events``, partitioned by topic and arrival day."""
    events = normalize_events(context.subscribe(*config.EVENT_TOPICS))
    return context.append("events", events, "topic", "arrival_day")


def normalize_all_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land all six event topics in one common event table."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_event_landing(context)])
    return context.read("events", COMMON_EVENT_SCHEMA).select(
        "record_id",
        "topic",
        "event_code",
        "event_time",
        "time_is_arrival",
        *_COMMON_COLUMNS,
    )


@dataclass(frozen=True)
class PayloadDeduplicator(ExpiringStateProcessor):
    """Drops a record if an identical payload arrived on the same topic at most ``horizon`` earlier.

    Each duplicate restarts the horizon. Within a time bucket as long as the horizon, only the first
    record can be kept, so map-side aggregation reduces bursts of the same payload. The state
    identifies payloads by their SHA-256 ``digest``, which is null for a null payload.
    """

    horizon: timedelta = 5 * MINUTE
    state_schema = "topic string, digest binary, arrived_at timestamp"

    def _recent(self, df: DataFrame) -> DataFrame:
        return df.filter(
            col("arrived_at")
            >= df.agg(F.max("arrived_at") - interval(self.horizon)).scalar()
        )

    def output(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Return the deduplicated batch. Null payloads are never treated as duplicates."""
        dedup_keys = ["digest", "topic", "blank"]
        recent_state = (
            state
            if state.isEmpty()
            else prefilter(self._recent(state), batch.select("digest"))
        )
        previous_arrival = lag("last_arrival").over(
            Window.partitionBy(*dedup_keys).orderBy("last_arrival")
        )
        return (
            union_all([batch, recent_state])
            .withColumn("blank", when(isnull("digest"), col("record_id")))
            .groupBy(*dedup_keys, time_bucket("arrived_at", self.horizon))
            .agg(
                F.min(struct(*ARRIVAL_ORDER, "payload")).alias("first"),
                F.max("arrived_at").alias("last_arrival"),
            )
            .withColumn("quiet", micros_between(previous_arrival, "first.arrived_at"))
            .filter(isnull("quiet") | (col("quiet") > to_micros(self.horizon)))
            .select("first.record_id", "topic", "first.arrived_at", "first.payload")
            .filter("record_id IS NOT NULL")
        )

    def condense(self, df: DataFrame) -> DataFrame:
        """Return the latest arrival time for each topic and digest still within the horizon."""
        recent = filter_not_null(self._recent(df), "digest")
        return recent.groupBy("topic", "digest").agg(
            F.max("arrived_at").alias("arrived_at")
        )


def start_deduplication(
    context: StreamContext, horizon: timedelta = 5 * MINUTE
) -> StreamingQuery:
    """Append deduplicated records from all topics to the table ``kept_records``."""
    records = context.subscribe().withColumn("digest", unhex(sha2("payload", 256)))
    return start_expiring_state_stream(
        context, "kept_records", records, PayloadDeduplicator(horizon)
    )


def dedupe_resent_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages resent by producers so they do not inflate counts and alerts."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_deduplication(context)])
    return context.read("kept_records", DEDUPLICATED_RECORD_SCHEMA)
