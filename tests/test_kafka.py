"""Tests for the Kafka source and sink using a fake connector. No broker is started."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import START, at, records, collect_tuples
from tripline import cli, config
from tripline.sources.alert_sinks import KafkaAlertSink
from tripline.sources.topics import KafkaTopicSource, from_kafka_rows
from tripline.streaming import service

CONNECTOR_SCHEMA = (
    "value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def make_fake_connector(
    values_by_topic, expected_reader_options, expected_writer_options
):
    """Build a data source with Kafka's columns and options that uses ``kafka.bootstrap.servers`` as its output directory."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.rows = [
                (value, topic, 0, 3 * n, START)
                for n, value in enumerate(values_by_topic[topic])
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.rows[start["next"] :]), {"next": len(self.rows)}

        def readBetweenOffsets(self, start, end):
            return iter(self.rows[start["next"] : end["next"]])

    class Writer(DataSourceStreamWriter):
        def __init__(self, options):
            self.prefix = f"{options['kafka.bootstrap.servers']}/{options['topic']}"

        def write(self, rows):
            for row in rows:
                Path(f"{self.prefix}.{uuid.uuid4().hex}").write_text(row.value)
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            return CONNECTOR_SCHEMA

        def simpleStreamReader(self, schema):
            assert all(
                self.options.get(key) == value
                for key, value in expected_reader_options.items()
            )
            return Reader(self.options["subscribe"])

        def streamWriter(self, schema, overwrite):
            assert all(
                self.options.get(key) == value
                for key, value in expected_writer_options.items()
            )
            return Writer(self.options)

    return Connector


def test_detection_reads_and_writes_kafka_topics_with_cli_options(
    spark, tmp_path, monkeypatch
):
    values = [b'{"geo": "USA"}', None, b"\xff", b'{"geo": "Oskuria"}']
    options = {"kafka.security.protocol": "SSL", "startingOffsets": "earliest"}
    connector = make_fake_connector(
        {config.LOGIN_TOPIC: values}, options, options | {"startingOffsets": None}
    )
    spark.dataSource.register(connector)
    for module in ("topics", "alert_sinks"):
        monkeypatch.setattr(f"tripline.sources.{module}.KAFKA_FORMAT", "Connector")
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    monkeypatch.setattr(
        service,
        "DETECTIONS",
        {config.GEO_ALERTS: service.DETECTIONS[config.GEO_ALERTS]},
    )
    command = f"stream detections --kafka {tmp_path} --outputs {tmp_path}/out --checkpoints {tmp_path}/state"
    cli.main(
        [
            *command.split(),
            *(f"--kafka-option={key}={value}" for key, value in options.items()),
        ]
    )
    assert [
        json.loads(message_file.read_text())
        for message_file in tmp_path.glob("geo_login.*")
    ] == [{"geo": "Oskuria", "alert_type": "geo_violation", "severity": "high"}]


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_df = spark.createDataFrame(
        [
            (value, "login_logs", 2, offset, at(0))
            for offset, value in enumerate([b"{}", b"a\xff", None])
        ],
        CONNECTOR_SCHEMA,
    )
    records_df = from_kafka_rows(kafka_df)
    assert records_df.dtypes == records(spark, "any", []).dtypes
    assert collect_tuples(records_df, "offset_no", "payload") == [
        (0, "{}"),
        (1, "a\ufffd"),
        (2, None),
    ]
    assert records_df.agg(count_distinct("record_id")).first()[0] == 3


@pytest.mark.parametrize(
    ("topics", "subscription"),
    [(["a", "b"], {"subscribe": "a,b"}), ([], {"subscribePattern": "[^_].*"})],
)
def test_kafka_reader_defaults_to_latest_offsets_and_tolerates_data_loss(
    topics, subscription
):
    options = KafkaTopicSource("broker:9092").reader_options(topics)
    expected = {"startingOffsets": "latest", "failOnDataLoss": "false", **subscription}
    assert expected.items() <= options.items()


def test_kafka_options_can_be_overridden():
    reader_options = KafkaTopicSource(
        "broker:9092", {"startingOffsets": "earliest"}
    ).reader_options(["a"])
    writer_options = KafkaAlertSink(
        "broker:9092", {"kafka.acks": "all"}
    ).writer_options("geo_login")
    assert reader_options["startingOffsets"] == "earliest"
    assert writer_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "geo_login",
        "kafka.acks": "all",
    }
