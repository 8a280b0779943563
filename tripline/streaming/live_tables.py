"""Tables updated incrementally by streams: the dashboard cache, hourly counters and host states.

Each batch is reduced to its changed keys and merged under its batch ID, so replays are idempotent.
Every merge is order-independent, so batch boundaries and restarts do not affect the results.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tripline import config, dashboard
from tripline.functions.payloads import is_json
from tripline.functions.times import utc_hour
from tripline.sources import messages
from tripline.sources.folders import Folder
from tripline.sources.tables import filter_not_null
from tripline.sources.topics import RECORD_SCHEMA
from tripline.sources.versioned import MergeTable
from tripline.streaming.context import StreamContext, await_all

_HOST_TOPICS = (config.LOGIN_TOPIC, config.PROCESS_TOPIC, config.PRIVILEGE_TOPIC)
_HOST_COUNTERS = ("failed_logins", "process_starts", "privilege_count")


class DashboardCache:
    """Caches the latest ``size`` records per topic, from which the dashboard pages are computed."""

    def __init__(
        self,
        outputs: Folder,
        size: int = config.RECENT_RECORDS,
        name: str = "dashboard_cache",
    ) -> None:
        self._size = size
        self._name = name
        schema = f"{RECORD_SCHEMA}, is_json boolean"
        self._table = MergeTable(outputs / name, schema, self._newest)

    def _newest(self, records: DataFrame) -> DataFrame:
        return dashboard.get_recent_logs(records, self._size).drop("entry_no")

    def start(
        self, context: StreamContext, topics: Collection[str] = config.DASHBOARD_TOPICS
    ) -> StreamingQuery:
        """Start the query that updates the cache. Only records selected for caching are parsed."""

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            latest_records = self._newest(batch).withColumn(
                "is_json", is_json(col("payload"))
            )
            self._table.merge(latest_records, batch_id)

        writer = context.subscribe(*topics).writeStream.foreachBatch(merge_batch)
        return context.start(self._name, writer)

    def read(self) -> DataFrame:
        """Return the cached topic records with their ``is_json`` flag."""
        return self._table.read()


def dashboard_cache_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topics: Collection[str] = config.DASHBOARD_TOPICS,
    size: int = config.RECENT_RECORDS,
) -> DataFrame:
    """Maintain a cache of the latest records for each dashboard topic."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    cache = DashboardCache(context.outputs, size)
    await_all([cache.start(context, topics)])
    return cache.read().select("topic", "record_id", "arrived_at", "payload", "is_json")


class TopicCounters:
    """Counts records, payload bytes and suspicious records per topic and arrival hour."""

    def __init__(self, outputs: Folder) -> None:
        schema = (
            "topic string, hour_start timestamp, total bigint, payload_bytes bigint, "
            "suspicious bigint"
        )
        self._table = MergeTable(outputs / "topic_counters", schema, self._add_up)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("total", "payload_bytes", "suspicious")
        )
        return counts.groupBy("topic", "hour_start").agg(*sums)

    def start(self, context: StreamContext) -> StreamingQuery:
        """Start the query that updates the counters for all topics."""
        counts = dashboard.flag_suspicious(context.subscribe()).select(
            "topic",
            utc_hour("arrived_at").alias("hour_start"),
            lit(1).alias("total"),
            zeroifnull(octet_length("payload")).alias("payload_bytes"),
            col("suspicious").cast("int"),
        )

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.merge(self._add_up(batch), batch_id)

        return context.start(
            "topic_counters", counts.writeStream.foreachBatch(merge_batch)
        )

    def read(self) -> DataFrame:
        """Return the counters with their suspicion rate, including the current partial hour."""
        return self._table.read().withColumn(
            "suspicion_rate", dashboard.suspicion_rate()
        )


def topic_counters_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly volume and suspicious-record counts per topic as history for the dashboard."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    counters = TopicCounters(context.outputs)
    await_all([counters.start(context)])
    return counters.read()


class HostStates:
    """Tracks each host's counters and its latest successful login by event time."""

    def __init__(self, outputs: Folder) -> None:
        schema = (
            "computer_name string, failed_logins bigint, process_starts bigint, "
            "privilege_count bigint, last_arrival timestamp, "
            "last_login struct<event_time: timestamp, record_id: bigint, src_ip: string>"
        )
        self._table = MergeTable(outputs / "host_states", schema, self._add_up)

    @staticmethod
    def _add_up(changes: DataFrame) -> DataFrame:
        return changes.groupBy("computer_name").agg(
            *(F.sum(name).alias(name) for name in _HOST_COUNTERS),
            F.max("last_arrival").alias("last_arrival"),
            F.max("last_login").alias("last_login"),
        )

    def start(self, context: StreamContext) -> StreamingQuery:
        """Start the query that upserts the hosts in each batch."""
        parsed = messages.parse_messages(
            context.subscribe(*_HOST_TOPICS), messages.combined_schema(*_HOST_TOPICS)
        )
        is_login, is_process, is_privilege = (
            col("topic") == topic for topic in _HOST_TOPICS
        )
        counter_conditions = (
            is_login & col("success").eqNullSafe(False),
            is_process,
            is_privilege,
        )
        is_successful_login = is_login & col("success") & isnotnull("event_time")
        changes = messages.with_event_time(
            filter_not_null(parsed, "ComputerName")
        ).select(
            col("ComputerName").alias("computer_name"),
            *(
                condition.cast("int").alias(name)
                for name, condition in zip(_HOST_COUNTERS, counter_conditions)
            ),
            col("arrived_at").alias("last_arrival"),
            when(
                is_successful_login, struct("event_time", "record_id", "src_ip")
            ).alias("last_login"),
        )

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.merge(self._add_up(batch), batch_id)

        return context.start(
            "host_states", changes.writeStream.foreachBatch(merge_batch)
        )

    def read(self) -> DataFrame:
        """Return the current state as one row per host."""
        return self._table.read().selectExpr(
            "* EXCEPT (last_login)",
            "last_login.event_time AS last_login_time",
            "last_login.src_ip AS last_login_ip",
        )


def host_state_upsert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live table with each host's counters and its latest successful login."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    hosts = HostStates(context.outputs)
    await_all([hosts.start(context)])
    return hosts.read()
