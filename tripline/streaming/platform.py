"""Entry points that run the detections together with a live dashboard of alerts and logs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tripline import dashboard
from tripline.config import (
    ALERT_TOPICS,
    DASHBOARD_TOPICS,
    DEFAULT_POLICY,
    RECENT_RECORDS,
    Policy,
)
from tripline.operators.joins import union_all
from tripline.sources.alert_sinks import AlertSink, FileAlertSink
from tripline.sources.folders import Folder
from tripline.sources.topics import RECORD_SCHEMA, TopicSource
from tripline.sources.versioned import MergeTable
from tripline.streaming.context import StreamContext, await_all
from tripline.streaming.service import start_detections


class LiveDashboardState:
    """Stores each dashboard topic's latest messages, plus one row with its total ``received`` count."""

    def __init__(self, outputs: Folder, size: int = RECENT_RECORDS) -> None:
        self._size = size
        self._table = MergeTable(
            outputs / "live_pages", f"{RECORD_SCHEMA}, received bigint", self._combine
        )

    def _newest_and_counts(self, messages: DataFrame, counts: DataFrame) -> DataFrame:
        latest_records = dashboard.get_recent_logs(messages, self._size).drop(
            "entry_no"
        )
        return union_all(
            [
                latest_records,
                counts.groupBy("topic").agg(F.sum("received").alias("received")),
            ]
        )

    def _combine(self, state: DataFrame) -> DataFrame:
        return self._newest_and_counts(
            state.filter("received IS NULL"), state.filter("received IS NOT NULL")
        )

    def start(
        self, context: StreamContext, alert_source: TopicSource
    ) -> StreamingQuery:
        """Start consuming log topics from the context's source and alert topics from ``alert_source``."""
        logs = context.subscribe(
            *(topic for topic in DASHBOARD_TOPICS if topic not in ALERT_TOPICS)
        )
        alerts = alert_source.subscribe(
            context.spark,
            [topic for topic in DASHBOARD_TOPICS if topic in ALERT_TOPICS],
        )

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.merge(
                self._newest_and_counts(
                    batch, batch.selectExpr("topic", "1 AS received")
                ),
                batch_id,
            )

        return context.start(
            "live_pages",
            union_all([logs, alerts]).writeStream.foreachBatch(merge_batch),
        )

    def read(self) -> DataFrame:
        """Return all dashboard entries, each with its topic's counts. Alerts have a null ``record_id``."""
        state = self._table.read()
        topic_window = Window.partitionBy("topic")
        entries = dashboard.flag_suspicious(
            dashboard.get_recent_logs(state.filter("received IS NULL"), self._size)
        )
        counts = state.filter("received IS NOT NULL").select("topic", "received")
        return (
            entries.drop("received")
            .join(counts, "topic")
            .select(
                "topic",
                "entry_no",
                when(~col("topic").isin(*ALERT_TOPICS), col("record_id")).alias(
                    "record_id"
                ),
                "payload",
                "suspicious",
                "received",
                count("*").over(topic_window).alias("total"),
                count_if("suspicious").over(topic_window).alias("suspicious_count"),
            )
        )


def run_platform(
    context: StreamContext, sink: AlertSink, policy: Policy = DEFAULT_POLICY
) -> None:
    """Run the detection and dashboard queries concurrently. If one fails, stop all and raise.

    The dashboard reads alerts from the sink if it is file-based, otherwise from the context's broker.
    """
    dashboard_state = LiveDashboardState(context.outputs)
    alert_source = sink if isinstance(sink, FileAlertSink) else context.source

    def start_queries() -> Iterator[StreamingQuery]:
        yield from start_detections(context, sink, policy)
        yield dashboard_state.start(context, alert_source)

    await_all(start_queries())
    if context.interval is None:
        # The dashboard query only processed data available when it started, so rerun it to catch up.
        await_all([dashboard_state.start(context, alert_source)])


def live_dashboard_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the detections together with the dashboard, which shows their alerts alongside the latest logs."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    run_platform(context, FileAlertSink(context.outputs.path), policy)
    return LiveDashboardState(context.outputs).read()
