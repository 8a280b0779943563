"""Streaming access detections: new source IPs on a host and privilege assignments without a logon."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    least,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tripline.config import (
    DEFAULT_POLICY,
    LOGIN_TOPIC,
    LOGON_CODE,
    PRIVILEGE_TOPIC,
    Policy,
)
from tripline.detections import drop_future_events
from tripline.functions.times import (
    HOUR,
    interval,
    to_micros,
    micros_between,
    time_bucket,
)
from tripline.operators.joins import lookup_table, prefilter, union_all
from tripline.operators.ordered import join_as_of
from tripline.sources.folders import materialize
from tripline.sources.messages import parse_logins, parse_privileges
from tripline.sources.tables import filter_not_null, read_table, stream_table
from tripline.sources.topics import ARRIVAL_ORDER
from tripline.streaming.context import StreamContext, await_all
from tripline.streaming.folds import ExpiringStateProcessor, start_expiring_state_stream

NEW_SOURCE_SCHEMA = (
    "computer_name string, src_ip string, record_id bigint, arrived_at timestamp, geo string, "
    "host_role string"
)
ORPHAN_SCHEMA = (
    "record_id bigint, computer_name string, priv_time timestamp, privilege_name string"
)


def find_first_logins(
    logins: DataFrame, archive: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return the first successful login for each (host, source IP) pair that has none in the archive.

    ``logins`` and ``archive`` are streams, to be run in update mode. Archived pairs seed the state in
    the first batch and sort before any live record, so later batches look up only their own keys.
    """
    key_columns = ["computer_name", "src_ip"]
    live_logins = logins.selectExpr(
        "ComputerName AS computer_name",
        "src_ip",
        "success",
        "true AS is_live",
        "geo",
        *ARRIVAL_ORDER,
    )
    archived_logins = archive.selectExpr(*key_columns, "success", "false AS is_live")
    return (
        filter_not_null(
            union_all([live_logins, archived_logins]).filter("success"), *key_columns
        )
        .groupBy(*key_columns)
        .agg(F.min(struct("is_live", *ARRIVAL_ORDER, "geo")).alias("first"))
        .filter("first.is_live")
        # Deduplicate on a struct key to force a separate stage: RocksDB rejects a second state store in a task.
        .withColumn("pair", struct(*key_columns))
        .dropDuplicates(["pair"])
        .select(*key_columns, "first.record_id", "first.arrived_at", "first.geo")
        .join(
            lookup_table(inventory.select("computer_name", "host_role")),
            "computer_name",
            "left",
        )
    )


def start_new_sources(context: StreamContext, data_dir: str) -> StreamingQuery:
    """Append first-seen logins to ``new_sources``, using the archive in ``data_dir`` as the baseline."""
    alerts = find_first_logins(
        parse_logins(context.subscribe(LOGIN_TOPIC), mentioning="true"),
        stream_table(context.spark, data_dir, "login_events"),
        read_table(context.spark, data_dir, "host_inventory"),
    )
    writer = alerts.writeStream.outputMode("update").foreachBatch(
        context.batch_appender("new_sources")
    )
    return context.start("new_sources", writer)


def new_source_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on the first successful login from each source IP to each host."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_new_sources(context, data_dir)])
    return context.read("new_sources", NEW_SOURCE_SCHEMA)


@dataclass(frozen=True)
class OrphanPrivilegeDetector(ExpiringStateProcessor):
    """Detects privilege events with no logon on the same host in the preceding ``look_back`` window.

    Logons may arrive late, so each event is buffered until both streams are more than ``lateness``
    past it. Only the first and last logon per host and time bucket need to be kept in state.
    """

    look_back: timedelta
    lateness: timedelta
    state_schema = (
        "is_logon boolean, computer_name string, event_time timestamp, record_id bigint, "
        "privilege_name string"
    )

    def _is_settled(
        self, events: DataFrame, margin: timedelta = timedelta(0)
    ) -> Column:
        # The latest event of each stream is always retained, so the watermark can be derived from state.
        max_logon_time, max_privilege_time = (
            F.max(when(col("is_logon") == is_logon, col("event_time")))
            for is_logon in (True, False)
        )
        min_stream_time = events.agg(
            when(
                max_logon_time.isNotNull() & max_privilege_time.isNotNull(),
                least(max_logon_time, max_privilege_time),
            )
        ).scalar()
        return (
            col("event_time") < min_stream_time - interval(self.lateness + margin)
        ).eqNullSafe(True)

    def output(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Return orphan privilege events finalized by this batch, dropping those behind the previous watermark."""
        events = union_all([batch, state])
        finalized = materialize(
            events.filter(
                ~col("is_logon") & self._is_settled(events) & ~self._is_settled(state)
            )
        )
        logons = prefilter(
            events.filter("is_logon"), finalized.select("computer_name").distinct()
        )
        micros_since_logon = micros_between("logon.event_time", "event_time")
        return (
            join_as_of(
                finalized,
                logons.select("computer_name", "event_time"),
                ["computer_name"],
                "event_time",
                "logon",
            )
            .filter(isnull("logon") | (micros_since_logon > to_micros(self.look_back)))
            .selectExpr(
                "record_id",
                "computer_name",
                "event_time AS priv_time",
                "privilege_name",
            )
        )

    def condense(self, state: DataFrame) -> DataFrame:
        """Compact the state to pending privilege events and the logons that could still match one."""
        logons = (
            state.filter(col("is_logon") & ~self._is_settled(state, self.look_back))
            .groupBy(
                "is_logon", "computer_name", time_bucket("event_time", self.look_back)
            )
            .agg(
                array_distinct(array(F.min("event_time"), F.max("event_time"))).alias(
                    "ends"
                )
            )
            .select("is_logon", "computer_name", explode("ends").alias("event_time"))
        )
        return union_all(
            [state.filter(~col("is_logon") & ~self._is_settled(state)), logons]
        )


def start_orphan_privileges(
    context: StreamContext,
    policy: Policy = DEFAULT_POLICY,
    look_back: timedelta = 8 * HOUR,
) -> StreamingQuery:
    """Append privilege events with no matching logon to ``orphan_privileges`` once they are finalized."""
    common_columns = ("ComputerName AS computer_name", "event_time", "arrived_at")
    logins = parse_logins(context.subscribe(LOGIN_TOPIC), mentioning=LOGON_CODE)
    logons = logins.filter(col("EventCode") == LOGON_CODE).selectExpr(
        "true AS is_logon", *common_columns
    )
    privileges = parse_privileges(context.subscribe(PRIVILEGE_TOPIC)).selectExpr(
        "false AS is_logon", *common_columns, "record_id", "Privilege AS privilege_name"
    )
    events = drop_future_events(union_all([privileges, logons]), policy)
    valid_events = filter_not_null(events, "computer_name", "event_time").drop(
        "arrived_at"
    )
    return start_expiring_state_stream(
        context,
        "orphan_privileges",
        valid_events,
        OrphanPrivilegeDetector(look_back, policy.lateness),
    )


def orphan_privilege_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Alert on privilege assignments with no logon on the same host in the preceding eight hours."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_orphan_privileges(context, policy)])
    return context.read("orphan_privileges", ORPHAN_SCHEMA)
