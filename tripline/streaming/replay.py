"""Replay recorded topics with a simulated outage to show what a restart recovers and what it drops."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripline import config, detections
from tripline.config import DEFAULT_POLICY, Policy
from tripline.sources.folders import Folder, Publisher, work_folder
from tripline.sources.messages import parse_logins
from tripline.sources.tables import read_table
from tripline.sources.topics import RecordedTopicSource
from tripline.streaming.context import StreamContext, await_all

# Default timestamps for the initial subscription and the start of the outage.
SUBSCRIBED_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)
STOPPED_AT = datetime(2026, 4, 3, tzinfo=timezone.utc)

_WINDOW_SCHEMA = "src_ip string, start_time timestamp, end_time timestamp, failed_count bigint, run_no int"
_DELIVERY_SCHEMA = (
    "record_id bigint, topic string, partition_no int, offset_no bigint, run_no int"
)


class TopicReplayer:
    """Delivers recorded topic data to ``context`` unchanged and in increments, simulating arrival over time."""

    def __init__(
        self, records: DataFrame, topics: Sequence[str], base_folder: Folder
    ) -> None:
        self._waiting = records.filter(col("topic").isin(*topics))
        self._feed = Publisher(base_folder / "feed")
        self._deliveries = 0
        source = RecordedTopicSource((self._feed.folder / "delivery-*").path)
        self.context = StreamContext.in_folder(source, base_folder)

    def advance(self, cutoff: datetime | None) -> None:
        """Deliver the pending records that arrived before ``cutoff``, or all of them if it is ``None``."""
        is_due = lit(True) if cutoff is None else col("arrived_at") < cutoff
        self._deliveries += 1
        self._feed.table(f"delivery-{self._deliveries}", self._waiting.filter(is_due))
        self._waiting = self._waiting.filter(~is_due)


def brute_force_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stopped_at: datetime = STOPPED_AT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Stop and restart the brute-force detector, tagging each alert window with the run that closed it.

    Open windows and their counts are restored after the restart. Closed windows are not reopened,
    so late failures that arrive for them in the second run are dropped.
    """
    records = read_table(spark, data_dir, "topic_records")
    replayer = TopicReplayer(
        records, [config.LOGIN_TOPIC], work_folder(spark, work_dir)
    )
    context = replayer.context
    logins = parse_logins(context.subscribe(config.LOGIN_TOPIC))
    windows = detections.detect_brute_force(logins, policy).drop(
        *detections.BRUTE_FORCE_LABELS
    )
    for run_no, cutoff in enumerate((stopped_at, None), start=1):
        replayer.advance(cutoff)
        await_all(
            [context.append("windows", windows.withColumn("run_no", lit(run_no)))]
        )
    return context.read("windows", _WINDOW_SCHEMA)


def start_tail(context: StreamContext, name: str, records: DataFrame) -> StreamingQuery:
    """Append records that arrive after the initial subscription to the table ``name``.

    The first start advances the checkpoint past the backlog without reading it. Restarts resume
    from the checkpoint and catch up on all records that arrived while the query was stopped.
    """
    markers = Publisher(context.checkpoints / name / "tail")
    if not markers.folder.names():
        noop_writer = records.writeStream.foreachBatch(lambda batch, batch_id: None)
        await_all([replace(context, interval=None).start(name, noop_writer)])
        markers.text("subscribed", "")
    return context.start(
        name, records.writeStream.foreachBatch(context.batch_appender(name))
    )


def tail_from_latest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topics: Sequence[str] = (config.LOGIN_TOPIC, config.PROCESS_TOPIC),
    subscribed_at: datetime = SUBSCRIBED_AT,
    stopped_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Subscribe from the latest offsets, stop, then catch up, tagging each record with the run that read it."""
    replayer = TopicReplayer(
        read_table(spark, data_dir, "topic_records"),
        topics,
        work_folder(spark, work_dir),
    )
    context = replayer.context
    offsets = context.subscribe(*topics).drop("arrived_at", "payload")
    for run_no, cutoff in ((1, subscribed_at), (1, stopped_at), (2, None)):
        replayer.advance(cutoff)
        await_all(
            [start_tail(context, "tail", offsets.withColumn("run_no", lit(run_no)))]
        )
    return context.read("tail", _DELIVERY_SCHEMA)
