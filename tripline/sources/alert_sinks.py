"""Sinks that publish each alert as a JSON message to Kafka topics or JSON Lines directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripline.functions.payloads import MILLISECOND_TIMESTAMP_FORMAT, row_as_json
from tripline.operators.joins import union_all
from tripline.sources.topics import KAFKA_FORMAT


def encode_alerts(
    alerts: DataFrame, time_format: str = MILLISECOND_TIMESTAMP_FORMAT
) -> DataFrame:
    """Serialize each alert as a JSON object in the ``value`` column, omitting null fields."""
    return alerts.select(row_as_json(time_format).alias("value"))


def decode_alerts(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize published JSON messages into alerts with the given schema."""
    return messages.select(inline(array(from_json("value", schema))))


class AlertSink(Protocol):
    """Interface for streaming sinks that publish alerts."""

    def writer(self, alerts: DataFrame, topic: str) -> DataStreamWriter:
        """Return an unstarted stream writer that appends the alerts to ``topic``."""


@dataclass(frozen=True)
class KafkaAlertSink:
    """Kafka sink with at-least-once delivery: a retried batch is sent again."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    time_format: str = MILLISECOND_TIMESTAMP_FORMAT

    def writer_options(self, topic: str) -> dict[str, str]:
        """Return the Kafka connector options for an alert topic."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": topic,
            **self.options,
        }

    def writer(self, alerts: DataFrame, topic: str) -> DataStreamWriter:
        """Return an unstarted stream writer that appends the alerts to ``topic``."""
        messages = encode_alerts(alerts, self.time_format)
        return messages.writeStream.format(KAFKA_FORMAT).options(
            **self.writer_options(topic)
        )


@dataclass(frozen=True)
class FileAlertSink:
    """File sink with exactly-once delivery. Writes one JSON Lines directory per topic under ``path``."""

    path: str
    time_format: str = MILLISECOND_TIMESTAMP_FORMAT

    def writer(self, alerts: DataFrame, topic: str) -> DataStreamWriter:
        """Return an unstarted stream writer that appends the alerts to ``topic``."""
        messages = encode_alerts(alerts, self.time_format)
        return messages.writeStream.format("text").option(
            "path", f"{self.path}/{topic}"
        )

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic's committed messages as ``topic`` and ``value`` columns."""
        return spark.read.text(f"{self.path}/{topic}").select(
            lit(topic).alias("topic"), "value"
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream committed messages as topic records, using the file modification time as the arrival time.

        Lines have no offsets, so a hash of the file path and message serves as both record ID and offset.
        """
        record_hash = xxhash64("_metadata.file_path", "value")
        return union_all(
            spark.readStream.text(f"{self.path}/{topic}").select(
                record_hash.alias("record_id"),
                lit(topic).alias("topic"),
                lit(0).alias("partition_no"),
                record_hash.alias("offset_no"),
                col("_metadata.file_modification_time").alias("arrived_at"),
                col("value").alias("payload"),
            )
            for topic in topics
        )
