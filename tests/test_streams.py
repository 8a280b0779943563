"""Tests for streaming jobs across micro-batches, restarts, replays and failures."""

import json
import time
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    append_topic_records,
    iso_timestamp,
    make_record,
    run_sql,
    read_table_rows,
    collect_tuples,
)
from tripline import catalog, config
from tripline.plans import recorded
from tripline.session import CLUSTER_SETTINGS
from tripline.sources.alert_sinks import FileAlertSink
from tripline.sources.folders import Folder, Publisher, work_folder
from tripline.sources.tables import table_path
from tripline.sources.topics import ARRIVAL_ORDER, RecordedTopicSource
from tripline.streaming import access, attacks, ingest, live_tables, platform, service
from tripline.streaming.context import StreamContext, await_all
from tripline.streaming.folds import get_state_table

JOBS = catalog.jobs()
SQL_STATEMENTS = catalog.sql_statements()


@pytest.fixture
def feed(spark, tmp_path):
    """Append ``(topic, payload[, arrival])`` records, then restart a job and return its result."""
    record_ids = iter(range(10**6))

    def run_job(job, *records):
        append_topic_records(
            tmp_path / "data",
            [make_record(next(record_ids), *record) for record in records],
        )
        return job(spark, str(tmp_path / "data"), str(tmp_path / "work"))

    return run_job


def make_failed_login(src_ip, second, host="WKS-1"):
    return config.LOGIN_TOPIC, {
        "src_ip": src_ip,
        "ComputerName": host,
        "success": False,
        "timestamp": iso_timestamp(second),
    }


def logon(host, second):
    return config.LOGIN_TOPIC, {
        "EventCode": 4624,
        "LogonType": 10,
        "ComputerName": host,
        "timestamp": iso_timestamp(second),
    }


def privilege(host, second):
    return config.PRIVILEGE_TOPIC, {
        "ComputerName": host,
        "timestamp": iso_timestamp(second),
    }


def read_latest_state(spark, tmp_path, query_name):
    state_dirs = (tmp_path / "work" / "checkpoints" / query_name / "fold").iterdir()
    return spark.read.parquet(
        str(max(state_dirs, key=lambda state_dir: int(state_dir.name)))
    )


def notes(spark, tmp_path, query_name, processor):
    return get_state_table(
        StreamContext.recorded(spark, str(tmp_path / "data"), str(tmp_path / "work")),
        query_name,
        processor,
    )


@pytest.mark.parametrize(
    "name",
    [
        "geo_alert_stream",
        "process_alert_stream",
        "land_login_events",
        "normalize_all_events",
        "dedupe_resent_stream",
        "geo_alert_throttle_stream",
        "new_source_stream",
        "process_surprise_stream",
        "dashboard_cache_stream",
        "topic_counters_stream",
        "host_state_upsert_stream",
    ],
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, dense_logs, tmp_path, name
):
    for table in ("login_events", "process_events", "host_inventory"):
        Path(table_path(tmp_path, table)).symlink_to(table_path(dense_logs, table))
    rows = sorted(
        read_table_rows(dense_logs, "topic_records"),
        key=lambda row: [row[c] for c in ARRIVAL_ORDER],
    )
    for batch in (rows[:700], rows[700:720], [], rows[720:]):
        append_topic_records(tmp_path, batch)
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "work"))
    assert_same_rows(result_df, run_sql(dense_logs, SQL_STATEMENTS[name]))


@pytest.mark.parametrize(
    "name",
    ["dashboard_cache_stream", "topic_counters_stream", "host_state_upsert_stream"],
)
def test_live_tables_are_independent_of_read_order(spark, dense_logs, tmp_path, name):
    rows = read_table_rows(dense_logs, "topic_records")
    for batch in (rows[-300:], rows[:-300]):
        append_topic_records(tmp_path, batch)
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "work"))
    assert_same_rows(result_df, run_sql(dense_logs, SQL_STATEMENTS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "brute_force_restart",
        "rdp_privilege_alert_stream",
        "distributed_brute_force_stream",
        "new_source_stream",
    ],
)
def test_stateful_streams_work_with_cluster_state_store(
    spark, configure, dense_logs, name
):
    for key, value in CLUSTER_SETTINGS.items():
        configure(key, value)
    assert_same_rows(
        JOBS[name](spark, dense_logs), run_sql(dense_logs, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize(
    ("name", "surviving_writes"),
    [
        *product(
            [
                "dedupe_resent_stream",
                "topic_counters_stream",
                "host_state_upsert_stream",
            ],
            [1, 2],
        ),
        ("new_source_stream", 1),
    ],
)
def test_batch_that_crashes_after_write_is_applied_exactly_once(
    spark, dense_logs, tmp_path, monkeypatch, name, surviving_writes
):
    original_publish, writes = Publisher._reveal, []

    def publish_then_crash(*args):
        writes.append(original_publish(*args))
        if len(writes) == surviving_writes:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Publisher, "_reveal", publish_then_crash)
        JOBS[name](spark, dense_logs, str(tmp_path))
    assert_same_rows(
        JOBS[name](spark, dense_logs, str(tmp_path)),
        run_sql(dense_logs, SQL_STATEMENTS[name]),
    )


def expected_messages(data_dir, *statement_names):
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        return value

    def serialize_row(row):
        fields = {
            name: to_json_value(value)
            for name, value in row.items()
            if value is not None
        }
        return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))

    return Counter(
        (topic, serialize_row(row))
        for topic, name in zip(config.ALERT_TOPICS, statement_names)
        for row in run_sql(data_dir, SQL_STATEMENTS[name]).to_pylist()
    )


@pytest.mark.parametrize("logs", ["company_logs", "dense_logs"])
@pytest.mark.parametrize(
    ("job", "windows"),
    [
        (service.detection_service, "brute_force_alert_stream"),
        (recorded.alert_messages, "brute_force_alerts"),
    ],
)
def test_each_alert_produces_one_message(spark, request, logs, job, windows):
    data_dir = request.getfixturevalue(logs)
    expected = expected_messages(
        data_dir, "geo_alerts", windows, "process_rule_alerts", "rdp_privilege_alerts"
    )
    assert {topic for topic, _ in expected} == set(config.ALERT_TOPICS)
    assert Counter(collect_tuples(job(spark, data_dir))) == expected


def test_live_dashboard_shows_logs_and_published_alerts_across_restarts(
    spark, dense_logs, tmp_path
):
    rows = read_table_rows(dense_logs, "topic_records")
    for batch in (rows[:900], rows[900:], []):
        append_topic_records(tmp_path, batch)
        pages = collect_tuples(
            platform.live_dashboard_service(
                spark, str(tmp_path), str(tmp_path / "work")
            )
        )
    sink = FileAlertSink(str(tmp_path / "work" / "outputs"))
    for topic in config.DASHBOARD_TOPICS:
        page = [row for row in pages if row[0] == topic]
        if topic in config.ALERT_TOPICS:
            published = collect_column(sink.published(spark, topic), "value")
            assert Counter(row[2:5] for row in page) <= Counter(
                (None, message, True) for message in published
            )
        else:
            published = sorted(
                [row[c] for c in (*ARRIVAL_ORDER, "payload")]
                for row in rows
                if row["topic"] == topic
            )
            assert [[*row[2:4]] for row in page] == [
                row[-2:] for row in reversed(published[-100:])
            ]
        assert [row[1] for row in page] == [*range(1, min(len(published), 100) + 1)]
        assert {row[5:] for row in page} == {
            (len(published), len(page), sum(row[4] for row in page))
        }


def continuous_context(spark, tmp_path):
    source = RecordedTopicSource(table_path(tmp_path, "topic_records"))
    folders = (
        Folder(spark, str(tmp_path / name)) for name in ("outputs", "checkpoints")
    )
    return StreamContext(source, *folders, interval=timedelta(milliseconds=200))


def test_one_failed_detection_stops_all_service_queries(spark, tmp_path):
    class FailingSink(FileAlertSink):
        def writer(self, alerts_df, topic):
            if topic == config.PROCESS_ALERTS:
                alerts_df = alerts_df.withColumn(
                    "severity", raise_error("simulated outage").cast("string")
                )
            return super().writer(alerts_df, topic)

    append_topic_records(
        tmp_path,
        [make_record(0, config.PROCESS_TOPIC, {"ProcessCreator": "excel.exe"})],
    )
    context = continuous_context(spark, tmp_path)
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        service.run_detections(context, FailingSink(context.outputs.path))
    assert spark.streams.active == []


def test_dashboard_cache_is_readable_and_up_to_date_while_stream_runs(spark, tmp_path):
    append_topic_records(tmp_path, [])
    context = continuous_context(spark, tmp_path)
    query = live_tables.DashboardCache(context.outputs, size=2).start(context)
    try:
        for record_id in range(10):
            append_topic_records(
                tmp_path, [make_record(record_id, config.LOGIN_TOPIC, None, record_id)]
            )
            deadline, expected_ids = (
                time.monotonic() + 60,
                list(range(record_id + 1))[-2:],
            )
            while (
                collect_column(
                    live_tables.DashboardCache(context.outputs, size=2).read(),
                    "record_id",
                )
                != expected_ids
            ):
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


def test_restart_restores_open_windows_without_reopening_closed_windows(feed):
    job = service.brute_force_alert_stream
    assert (
        feed(
            job, *[make_failed_login("a", second) for second in (0, 30, 60, 90)]
        ).count()
        == 0
    )
    assert (
        feed(
            job, make_failed_login("a", 100), make_failed_login("clock", 419.999)
        ).count()
        == 0
    )
    assert collect_tuples(
        feed(job, make_failed_login("clock", 420)), "start_time", "failed_count"
    ) == [(at(0), 5)]
    assert collect_column(
        feed(
            job, *[make_failed_login("late", 1)] * 5, make_failed_login("clock", 9000)
        ),
        "src_ip",
    ) == ["a"]


def test_max_clock_lead_protects_watermark_from_future_timestamps(feed):
    job = partial(
        service.brute_force_alert_stream,
        policy=config.Policy(max_clock_lead=timedelta(minutes=2)),
    )
    feed(job, (*make_failed_login("ahead", 10**8), 0))
    alerts_df = feed(
        job,
        *[(*make_failed_login("a", 120), 0)] * 5,
        (*make_failed_login("clock", 9000), 9000),
    )
    assert collect_column(alerts_df, "src_ip") == ["a"] * 4


def test_correlation_state_survives_restart_then_expires(spark, feed, tmp_path):
    job = service.rdp_privilege_alert_stream
    assert feed(job, logon("a", 0), logon("b", 899), privilege("c", 899)).count() == 0
    assert collect_column(
        feed(job, privilege("a", 600), logon("c", 700)), "ComputerName"
    ) == ["a", "c"]
    append_topic_records(
        tmp_path / "data",
        [make_record(100, *logon("x", 9000)), make_record(101, *privilege("y", 9000))],
    )
    context = StreamContext.recorded(
        spark, str(tmp_path / "data"), str(tmp_path / "work")
    )
    query = service.start_detection(
        context, FileAlertSink(context.outputs.path), config.RDP_ALERTS
    )
    await_all([query])
    # Only the last logon (replicated to two time buckets per salt) and the last privilege event remain in state.
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        == 2 * config.DEFAULT_POLICY.correlation_lanes + 1
    )


def test_skewed_join_key_is_spread_across_all_partitions(spark, feed, tmp_path):
    skewed_events = [privilege("gate", second // 2) for second in range(120)]
    pairs_df = feed(
        service.rdp_privilege_alert_stream, logon("gate", 0), *skewed_events
    )
    assert collect_tuples(pairs_df, "rdp_time", "priv_time") == [
        (at(0), at(second // 2)) for second in range(120)
    ]
    checkpoint = str(tmp_path / "work" / "checkpoints" / config.RDP_ALERTS)
    state_df = (
        spark.read.format("statestore").option("joinSide", "right").load(checkpoint)
    )
    assert set(collect_column(state_df, "partition_id")) == set(
        range(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@pytest.mark.parametrize(
    ("name", "time", "per_attack"),
    [
        ("brute_force_alert_stream", "end_time", 4),
        ("brute_force_restart", "end_time", 4),
        ("distributed_brute_force_stream", "end_time", 4),
        ("rdp_privilege_alert_stream", "rdp_time", 1),
        ("rdp_process_alert_stream", "priv_time", 1),
    ],
)
def test_backlog_retains_events_from_clocks_reset_to_epoch(
    feed, name, time, per_attack
):
    attack_events = [make_failed_login(src_ip, 0) for src_ip in "aaaaabcde"] + [
        logon("a", 0),
        privilege("a", 0),
    ]
    attack_events.append((config.PROCESS_TOPIC, {"ComputerName": "a"}))
    years = (1601, 1969, 1970, 2000)
    backdated_events = [
        (topic, fields | {"timestamp": f"{year}-01-01T00:00:00"})
        for year in years
        for topic, fields in attack_events
    ]
    alerts_df = feed(JOBS[name], *backdated_events, make_failed_login("clock", 0))
    assert Counter(
        timestamp.year for timestamp in collect_column(alerts_df, time)
    ) == dict.fromkeys(years, per_attack)


def test_local_session_defaults_to_one_state_store_per_core(
    spark, configure, dense_logs
):
    configure("spark.sql.shuffle.partitions", 200)
    spark.conf.unset("spark.sql.shuffle.partitions")
    query = attacks.start_distributed_attacks(
        StreamContext.recorded(spark, dense_logs, None)
    )
    await_all([query])
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


def test_duplicates_extend_deduplication_ttl_and_expired_payloads_are_evicted(
    spark, feed, tmp_path
):
    job = ingest.dedupe_resent_stream
    feed(
        job,
        ("t", "same", 0),
        ("t", "old", 0),
        ("other", "same", 1),
        ("t", None, 2),
        ("t", None, 2),
    )
    feed(job, ("t", "same", 300))
    deduplicated_df = feed(job, ("t", "same", 600), ("t", "same", 900.000001))
    assert collect_column(deduplicated_df, "record_id") == [0, 1, 2, 3, 4, 7]
    state_df = notes(
        spark, tmp_path, "kept_records", ingest.PayloadDeduplicator()
    ).read()
    assert collect_tuples(state_df) == [("t", sha256(b"same").digest(), at(900.000001))]


@pytest.mark.parametrize(
    "job", [ingest.dedupe_resent_stream, access.orphan_privilege_stream]
)
def test_small_batch_with_large_state_writes_only_state_delta(
    spark, feed, tmp_path, job
):
    def list_parquet_files():
        shared_dir = Path(work_folder(spark).path.removeprefix("file:")).parent
        return {*(tmp_path / "work").rglob("*.parquet"), *shared_dir.rglob("*.parquet")}

    feed(job, *(logon(f"WKS-{i}", 0) for i in range(2000)))
    files_before = list_parquet_files()
    feed(job, logon("WKS-7", 0))
    new_files = list_parquet_files() - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    assert all("notes" in file.parts for file in new_files)


def test_throttle_suppresses_out_of_order_violation(feed):
    def make_violation(second):
        return config.LOGIN_TOPIC, {"src_ip": "a", "geo": "Oskuria"}, second

    job = attacks.geo_alert_throttle_stream
    feed(job, make_violation(100), make_violation(101))
    published_df = feed(
        job, make_violation(99), make_violation(699.999), make_violation(700)
    )
    assert collect_tuples(published_df, "arrived_at", "suppressed_before") == [
        (at(100), 0),
        (at(700), 3),
    ]


def test_sessions_merge_on_out_of_order_event_and_close_with_microsecond_precision(
    spark, feed, tmp_path
):
    job = attacks.attack_session_stream
    feed(
        job,
        make_failed_login("a", 0),
        make_failed_login("a", 10, "WKS-2"),
        make_failed_login("a", 250),
        make_failed_login("a", 250.0005, None),
    )
    assert (
        feed(
            job, make_failed_login("a", 130), make_failed_login("clock", 670.000499)
        ).count()
        == 0
    )
    expected_sessions = [("a", at(0), at(250.0005), 5, 2)]
    assert (
        collect_tuples(feed(job, make_failed_login("clock", 670.0005)))
        == expected_sessions
    )
    assert (
        collect_tuples(feed(job, *[make_failed_login("late", 1)] * 5))
        == expected_sessions
    )
    assert collect_column(
        read_latest_state(spark, tmp_path, "attack_sessions"), "src_ip"
    ) == ["clock"]


def test_distributed_attacks_count_each_source_ip_once_across_restart(feed):
    job = attacks.distributed_brute_force_stream
    feed(
        job,
        make_failed_login("a", 0),
        make_failed_login("b", 30),
        make_failed_login("c", 60),
        make_failed_login(None, 60),
    )
    alerts_df = feed(
        job,
        make_failed_login("a", 20),
        make_failed_login("d", 90),
        make_failed_login("e", 100),
        make_failed_login("clock", 9000),
    )
    assert collect_tuples(alerts_df) == [("WKS-1", at(0), at(120), 5, 6)]


def test_unmatched_privilege_events_are_buffered_until_both_watermarks_pass(
    spark, feed, tmp_path
):
    job = access.orphan_privilege_stream
    lookback_seconds = 8 * 3600
    feed(
        job,
        logon("in time", -lookback_seconds),
        logon("expired", -lookback_seconds - 0.000001),
    )
    pending_events = [
        privilege(host, 0) for host in ("in time", "expired", "straggler")
    ]
    assert (
        feed(
            job, *pending_events, privilege("clock", 9000), logon("clock", 300)
        ).count()
        == 0
    )
    assert collect_column(
        feed(job, logon("straggler", 0), logon("clock", 300.000001)), "computer_name"
    ) == ["expired"]
    assert collect_column(
        feed(job, privilege("late", -5), logon("clock", 8000)), "computer_name"
    ) == ["expired"]
    detector = access.OrphanPrivilegeDetector(
        timedelta(seconds=lookback_seconds), config.DEFAULT_POLICY.lateness
    )
    hosts_in_state = collect_column(
        notes(spark, tmp_path, "orphan_privileges", detector).read(), "computer_name"
    )
    assert set(hosts_in_state) == {"clock", "straggler"}


def test_non_object_payloads_are_quarantined_unchanged(spark, feed, tmp_path):
    landed_df = feed(
        ingest.land_login_events,
        *[(config.LOGIN_TOPIC, payload) for payload in ("{}", "[1]", None)],
    )
    output_dir = tmp_path / "work" / "outputs"
    rejected_df = spark.read.parquet(str(output_dir / "rejected_logins"))
    assert collect_column(landed_df, "record_id") == [0]
    assert collect_tuples(rejected_df, "offset_no", "payload") == [
        (1, "[1]"),
        (2, None),
    ]
    assert (output_dir / "logins" / "arrival_day=2026-03-30").is_dir()
