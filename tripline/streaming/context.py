"""Source, output and checkpoint configuration for streams, with helpers to start and await queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripline.functions.times import format_interval
from tripline.sources.folders import Folder, Publisher, is_local, work_folder
from tripline.sources.tables import table_path
from tripline.sources.topics import RecordedTopicSource, TopicSource

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, temporarily use one shuffle partition per core unless explicitly configured.

    A stream copies the session config when it starts and never coalesces small partitions. With
    Spark's default it would commit 200 state stores per operator in every batch.
    """
    if not is_local(spark) or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


@dataclass(frozen=True)
class StreamContext:
    """Shared configuration for a set of streams, each with its own output and checkpoint subfolder.

    With an ``interval``, queries trigger one batch per interval until stopped. Without one, they
    process all available data and then stop, which suits scheduled runs.
    """

    source: TopicSource
    outputs: Folder
    checkpoints: Folder
    interval: timedelta | None = None

    @classmethod
    def in_folder(cls, source: TopicSource, base_folder: Folder) -> StreamContext:
        """Create a context that stores outputs and checkpoints under ``base_folder``."""
        return cls(source, base_folder / "outputs", base_folder / "checkpoints")

    @classmethod
    def recorded(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None
    ) -> StreamContext:
        """Create a context whose queries process the recorded topics in ``data_dir`` and then stop."""
        source = RecordedTopicSource(table_path(data_dir, "topic_records"))
        return cls.in_folder(source, work_folder(spark, work_dir))

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the streams run in."""
        return self.outputs.spark

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream records from the given topics, or from all topics if none are given."""
        return self.source.subscribe(self.spark, topics)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``name`` if one exists."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        writer = writer.option("checkpointLocation", (self.checkpoints / name).path)
        with _local_shuffle_partitions(self.spark):
            return writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}").start()

    def append(self, name: str, df: DataFrame, *partition_by: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", (self.outputs / name).path
        )
        return self.start(
            name, writer.partitionBy(*partition_by) if partition_by else writer
        )

    def batch_appender(self, name: str) -> Callable[[DataFrame, int], None]:
        """Return an idempotent ``foreachBatch`` function that writes one partition per non-empty batch."""
        publisher = Publisher(self.outputs / name)

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            partition_name = f"batch={batch_id}"
            if (publisher.folder / partition_name).exists():
                # Upstream stateful operators commit their state only if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                publisher.table_unless_empty(partition_name, batch)

        return append_batch

    def read(self, name: str, schema: str) -> DataFrame:
        """Read all rows appended to the table so far."""
        return (self.outputs / name).read(schema).drop("batch")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, or fails to start, stop the rest and raise."""
    running: list[StreamingQuery] = []
    try:
        running.extend(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
