"""Tests for table storage: idempotent loads, interrupted writes, reruns, and the shared directory."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    make_dt_interval,
    raise_error,
    sha2,
)

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    events,
    run_sql,
    total_shuffle_bytes,
    read_table_rows,
    collect_tuples,
    write_tables,
)
from tripline import catalog, config
from tripline.operators.joins import lookup_table
from tripline.plans import alerts, landing, retention, upkeep
from tripline.sources import folders
from tripline.sources.folders import Folder, Publisher
from tripline.sources.versioned import MergeTable, Partitioning

SQL_STATEMENTS = catalog.sql_statements()
SCHEMA = "key bigint, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def make_unit_counts(spark, *keys):
    return spark.range(1).select(
        explode(lit(list(keys)).cast("array<bigint>")).alias("key"), expr("1L AS total")
    )


def break_down(rows):
    return rows.withColumn("total", raise_error("simulated crash").cast("bigint"))


def list_parquet_files(directory):
    return {path for path in Path(directory).rglob("*.parquet")}


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    def open_table():
        return MergeTable(Folder(spark, tmp_path), SCHEMA, add_up, compact_after=3)

    assert collect_tuples(open_table().read()) == []
    for load_id in (5, 3, 5, 4, 3, 9, 4):
        open_table().merge(make_unit_counts(spark, 0, load_id), load_id)
    assert collect_tuples(open_table().read()) == [
        (0, 4),
        (3, 1),
        (4, 1),
        (5, 1),
        (9, 1),
    ]


def test_failed_merge_or_compaction_leaves_table_unchanged(spark, tmp_path):
    table = MergeTable(Folder(spark, tmp_path), SCHEMA, add_up)
    table.merge(make_unit_counts(spark, 1), 0)
    with pytest.raises(Exception, match="simulated crash"):
        table.merge(break_down(make_unit_counts(spark, 1)), 1)
    with pytest.raises(Exception, match="simulated crash"):
        MergeTable(Folder(spark, tmp_path), SCHEMA, break_down).compact()
    assert collect_tuples(table.read()) == [(1, 1)]
    table.merge(make_unit_counts(spark, 1), 1)
    assert collect_tuples(table.read()) == [(1, 2)]


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    partitioning = Partitioning("part", expr("string(key div 10)"))
    table = MergeTable(
        Folder(spark, tmp_path), SCHEMA, add_up, partitioning, compact_after=1
    )
    table.merge(make_unit_counts(spark, -15, 1, 11, 12), 0)
    files_before = set(table.read().inputFiles())
    table.merge(make_unit_counts(spark, 11), 1)
    assert collect_tuples(table.read()) == [(-15, 1), (1, 1), (11, 2), (12, 1)]
    assert {
        Path(file).parent.name for file in set(table.read().inputFiles()) - files_before
    } == {"part=1"}


def test_partition_overwrite_preserves_pending_loads_in_other_partitions(
    spark, tmp_path
):
    table = MergeTable(
        Folder(spark, tmp_path),
        SCHEMA,
        add_up,
        Partitioning("part", expr("string(key div 10)")),
    )
    table.merge(make_unit_counts(spark, 1, 11), 0)
    table.replace(make_unit_counts(spark, 12), only=["1"])
    assert collect_tuples(table.read()) == [(1, 1), (12, 1)]


def test_long_running_writer_deletes_only_its_own_superseded_files(spark, tmp_path):
    MergeTable(Folder(spark, tmp_path), SCHEMA, add_up).merge(
        make_unit_counts(spark, 1), 0
    )
    previous_run_files = list_parquet_files(tmp_path)
    table = MergeTable(Folder(spark, tmp_path), SCHEMA, add_up, compact_after=2)
    table.merge(make_unit_counts(spark, 1), 1)
    current_run_files = list_parquet_files(tmp_path) - previous_run_files
    for load_id in range(2, 20):
        table.merge(make_unit_counts(spark, 1), load_id)
    assert collect_tuples(table.read()) == [(1, 20)]
    assert previous_run_files <= list_parquet_files(tmp_path)
    assert current_run_files.isdisjoint(list_parquet_files(tmp_path))
    assert {str(file.parent) for file in previous_run_files} <= set(table.superseded())


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    Publisher(folder).text("commit", "first")
    with pytest.raises(FileExistsError):
        Publisher(folder).text("commit", "second")
    assert (folder.names(), folder.read_text("commit")) == (["commit"], "first")


@pytest.mark.parametrize(
    "job", [upkeep.compact_login_archive, upkeep.source_profile_upsert]
)
def test_daily_loads_are_idempotent(spark, dense_logs, tmp_path, job):
    for _ in range(2):
        result_df = job(spark, dense_logs, str(tmp_path), load_span=timedelta(days=1))
        assert_same_rows(result_df, run_sql(dense_logs, SQL_STATEMENTS[job.__name__]))


def make_logins(*arrival_hours):
    return [
        {
            "event_id": i,
            "arrived_at": at(3600 * hour),
            "event_time": at(i // 2),
            "src_ip": f"a{i % 3}",
        }
        for i, hour in enumerate(arrival_hours)
    ]


@pytest.mark.parametrize(
    "job", [upkeep.compact_login_archive, upkeep.source_profile_upsert]
)
def test_incremental_loads_with_intraday_appends_match_full_refresh(
    spark, tmp_path_factory, tmp_path, job
):
    rows = make_logins(0, 1, 1.5, 2, 30, 31, -48)
    for count in (2, 3, 5, 7):
        data_dir = write_tables(
            tmp_path_factory.mktemp("grown"), login_events=rows[:count] * 2
        )
        assert_same_rows(
            job(spark, data_dir, str(tmp_path)),
            run_sql(data_dir, SQL_STATEMENTS[job.__name__]),
        )


def test_rejects_changes_to_merged_rows_or_load_span(spark, tmp_path):
    archive = upkeep.DeduplicatedLogins(Folder(spark, tmp_path))
    archive.catch_up(events(spark, "login_events", *make_logins(0, 2)))
    with pytest.raises(ValueError, match="2026-03-30 00:00.* changed"):
        archive.catch_up(events(spark, "login_events", *make_logins(0, 2, 1, -30)))
    with pytest.raises(ValueError, match="loads of 1 day"):
        archive.catch_up(
            events(spark, "login_events", *make_logins(0, 2)), timedelta(hours=1)
        )
    assert collect_column(archive.table.read(), "event_id") == [0, 1]


def test_retention_preserves_evidence_across_crash_and_rerun(
    spark, tmp_path, monkeypatch
):
    def make_login(second, host="A", arrival_second=0):
        return {
            "event_time": at(second),
            "computer_name": host,
            "arrived_at": at(arrival_second),
            "geo": "Peru",
        }

    def crash(*_):
        raise OSError("simulated crash")

    logins = [
        make_login(0, arrival_second=100),
        make_login(-600),
        make_login(600),
        make_login(600.000001),
        make_login(0, "a"),
        make_login(0, None),
    ]
    verdict = {
        "verdict_id": 1,
        "event_kind": "login",
        "event_id": 1,
        "malicious": True,
        "decided_at": at(0),
    }
    logs = {"login": events(spark, "login_events", *logins)}
    verdicts_df = events(spark, "analyst_verdicts", verdict)
    archive = retention.RetainedArchive(Folder(spark, tmp_path))
    archive.catch_up(logs)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Publisher, "text", crash)
        archive.enforce(at(100), verdicts_df)
    for _ in range(2):
        archive.catch_up(logs)
        archive.enforce(at(100), verdicts_df)
        assert [row[2:] for row in collect_tuples(archive.summary())] == [
            (None, 1, 0, 0),
            ("A", 1, 2, 1),
            ("a", 1, 0, 0),
        ]
    assert collect_tuples(archive.table.read().filter("held"), "event_id", "geo") == [
        (2, "Peru"),
        (3, "Peru"),
    ]


def generate_large_process_events(spark, count):
    """Generate process events 20 seconds apart, round-robin over ten hosts, with synthetic 512-character commands."""
    timestamp = lit(at(0)) + make_dt_interval(secs=col("id") * 20)
    command = concat(
        *(sha2((col("id") * 4 + part).cast("string"), 512) for part in range(4))
    )
    columns = (
        "event_id",
        "arrived_at",
        "event_time",
        "computer_name",
        "process_command_line",
    )
    return (
        spark.range(count)
        .select("id", timestamp, timestamp, expr("concat('H', id % 10)"), command)
        .toDF(*columns)
    )


def retention_totals(archive):
    return tuple(archive.summary().groupBy().sum("expired", "held", "recent").first())


def test_retention_writes_events_once_and_does_not_shuffle_expired_events(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        retention, "lookup_table", lambda rows: lookup_table(rows, limit=0)
    )
    verdict = {
        "verdict_id": 1,
        "event_kind": "process",
        "event_id": 500,
        "malicious": True,
        "decided_at": at(0),
    }
    archive = retention.RetainedArchive(Folder(spark, tmp_path))
    archive.catch_up({"process": generate_large_process_events(spark, 20_000)})
    assert len([*tmp_path.rglob("*.parquet")]) == len(archive.table.read().inputFiles())
    shuffle_bytes_before = total_shuffle_bytes(spark)
    archive.enforce(at(20 * 20_000), events(spark, "analyst_verdicts", verdict))
    assert total_shuffle_bytes(spark) - shuffle_bytes_before < 20 * 20_000
    assert retention_totals(archive) == (19_993, 7, 0)


def test_retention_handles_heavy_duplication_and_intraday_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(retention, "_EVENTS_PER_TASK", 10_000)
    duplicates_df = (
        spark.range(50_000)
        .crossJoin(generate_large_process_events(spark, 1))
        .drop("id")
    )
    archive = retention.RetainedArchive(Folder(spark, tmp_path))
    shuffle_bytes_before = total_shuffle_bytes(spark)
    archive.catch_up(
        {"process": generate_large_process_events(spark, 20).union(duplicates_df)}
    )
    assert total_shuffle_bytes(spark) - shuffle_bytes_before < 100_000
    assert retention_totals(archive) == (0, 0, 20)
    archive.catch_up(
        {"process": generate_large_process_events(spark, 5000).union(duplicates_df)}
    )
    assert retention_totals(archive) == (0, 0, 5000)


def test_small_loads_do_not_rewrite_large_table(spark, tmp_path):
    table = MergeTable(Folder(spark, tmp_path), SCHEMA, add_up, compact_after=3)
    table.replace(spark.range(100_000).selectExpr("id AS key", "1L AS total"))
    base_files = set(table.read().inputFiles())
    for load_id in range(7):
        table.merge(make_unit_counts(spark, 5), load_id)
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) < len(base_files) + 4
    )
    assert collect_tuples(table.read().filter("total > 1")) == [(5, 8)]


@pytest.mark.parametrize(
    "job", [landing.land_privilege_accounts, alerts.alert_backfill]
)
def test_job_rerun_is_idempotent(spark, dense_logs, tmp_path, job):
    assert collect_tuples(job(spark, dense_logs, str(tmp_path))) == collect_tuples(
        job(spark, dense_logs, str(tmp_path))
    )


def test_single_day_rerun_preserves_alerts_that_started_before_midnight(
    spark, dense_logs, tmp_path
):
    full_backfill_rows = collect_tuples(
        alerts.alert_backfill(spark, dense_logs, str(tmp_path))
    )
    assert (
        collect_tuples(
            alerts.alert_backfill(
                spark, dense_logs, str(tmp_path), day=date(2026, 3, 23)
            )
        )
        == full_backfill_rows
    )


def test_single_day_rerun_overwrites_only_its_partition_even_with_empty_result(
    spark, tmp_path
):
    foreign_logins = [
        {"geo": "Oskuria", "event_time": event_time}
        for event_time in (at(0), at(86400), None)
    ]
    logs = [
        events(spark, "login_events", *foreign_logins),
        events(spark, "process_events"),
        events(spark, "privilege_events"),
    ]
    alerts.AlertTable(Folder(spark, tmp_path)).backfill(*logs)
    relaxed_table = alerts.AlertTable(
        Folder(spark, tmp_path), config.Policy(allowed_countries=("Oskuria",))
    )
    relaxed_table.rerun_day(date(2026, 3, 30), *logs)
    assert collect_tuples(relaxed_table.read(), "event_id", "alert_time") == [
        (2, at(86400)),
        (3, None),
    ]
    partitions = {Path(file).parent.name for file in relaxed_table.read().inputFiles()}
    assert partitions == {"alert_day=2026-03-31", "alert_day=undated"}


def test_every_validated_record_is_either_quarantined_or_accepted(
    spark, dense_logs, tmp_path
):
    quarantined_ids = collect_column(
        landing.quarantine_bad_records(spark, dense_logs, str(tmp_path)), "record_id"
    )
    accepted_df = spark.read.parquet(
        str(tmp_path / "checked_records" / "v00000001" / "outcome=accepted")
    )
    input_rows = [
        row
        for row in read_table_rows(dense_logs, "topic_records")
        if row["topic"] in config.EVENT_TOPICS
    ]
    assert sorted(quarantined_ids + collect_column(accepted_df, "record_id")) == sorted(
        row["record_id"] for row in input_rows
    )


def get_storage_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_temporary_tables_are_deleted_on_scope_exit_unless_retained(spark):
    with folders.temporary_tables():
        with folders.temporary_tables() as retain:
            temp_dir = get_storage_dir(folders.materialize(spark.range(1)))
            retained_dir = get_storage_dir(retain(folders.materialize(spark.range(1))))
        assert (temp_dir.exists(), retained_dir.exists()) == (False, True)
    assert not retained_dir.exists()


def test_only_materialized_tables_can_be_released(spark):
    materialized_df = folders.materialize(spark.range(1))
    storage_dir = get_storage_dir(materialized_df)
    with pytest.raises(KeyError):
        folders.release(spark.read.parquet(str(storage_dir)))
    folders.release(materialized_df)
    assert not storage_dir.exists()


def session_stub(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    configured_session = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert folders.shared_root(configured_session).path == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_root(session_stub("yarn", {}))
