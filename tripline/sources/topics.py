"""Streaming topic sources backed by Kafka or recorded Parquet files.

Both produce *topic records*: ``record_id, topic, partition_no, offset_no, arrived_at, payload``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft, xxhash64

from tripline.sources.folders import Folder
from tripline.sources.tables import TABLE_SCHEMAS

KAFKA_FORMAT = "kafka"
RECORD_SCHEMA = TABLE_SCHEMAS["topic_records"]

# There is no ordering across partitions, so sort by broker time and break ties by partition and offset.
ARRIVAL_ORDER = ("arrived_at", "partition_no", "offset_no", "record_id")


class TopicSource(Protocol):
    """A streaming source of topic records."""

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream records from the given topics, or from all topics if ``topics`` is empty."""


@dataclass(frozen=True)
class KafkaTopicSource:
    """Reads topic records from Kafka. Requires the ``spark-sql-kafka-0-10`` package.

    A new query starts at the latest offsets and skips offsets that the broker no longer retains
    instead of failing. ``options`` are passed to the connector and override these defaults.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the Kafka connector options for a subscription."""
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            # Split high-volume topic partitions across multiple tasks.
            "maxRecordsPerPartition": "1000000",
            **subscription,
            **self.options,
        }

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream records from the given topics, or from all topics if ``topics`` is empty."""
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            **self.reader_options(topics)
        )
        return from_kafka_rows(reader.load())


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records, replacing invalid UTF-8 instead of failing."""
    # Bit packing, unlike hashing, is collision-free within a topic; the topic hash separates topics' ID ranges.
    position = shiftleft(col("partition").cast("bigint"), 48).bitwiseOR(col("offset"))
    return kafka_df.select(
        xxhash64("topic").bitwiseXOR(position).alias("record_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


@dataclass(frozen=True)
class RecordedTopicSource:
    """Reads topic records from a Parquet file or a folder that receives new files.

    All available files form one micro-batch unless ``files_per_batch`` is set. Setting it is only
    safe if the files were written in arrival order.
    """

    path: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream records from the given topics, or from all topics if ``topics`` is empty."""
        records = Folder(spark, self.path).stream(RECORD_SCHEMA, self.files_per_batch)
        return records.filter(col("topic").isin(*topics)) if topics else records
