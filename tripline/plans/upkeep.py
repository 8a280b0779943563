"""Incrementally maintained tables: the compacted login archive and source profiles."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tripline.functions.times import DAY, to_micros, time_bucket, utc_day
from tripline.sources.folders import Folder, save_snapshot, work_folder
from tripline.sources.tables import (
    TABLE_SCHEMAS,
    all_not_null,
    deduplicate_events,
    filter_not_null,
    read_table,
)
from tripline.sources.versioned import MergeTable, Partitioning

# Payload columns set by the producer, excluding ingestion metadata.
_LOGIN_DEDUP_COLUMNS = (
    "event_code",
    "event_time",
    "event_type",
    "computer_name",
    "src_ip",
    "geo",
    "success",
    "logon_type",
)
_CONTACT_SCHEMA = (
    "src_ip string, computer_name string, events bigint, failures bigint, successes bigint, "
    "first_seen timestamp, last_seen timestamp, "
    "last_located struct<event_time: timestamp, event_id: bigint, geo: string>"
)


def split_incremental_loads(
    events: DataFrame, span: timedelta, bookmark: dict | None
) -> Iterator[tuple[DataFrame, dict]]:
    """Split the rows not covered by ``bookmark`` into one load per arrival-time bucket of length ``span``.

    Each load is yielded with an updated bookmark that records every bucket's latest arrival and row
    count. Buckets may therefore grow between runs, and whole buckets may be added or removed. If the
    row count up to a bucket's last merged arrival has changed, an error is raised before any load.
    Duplicates of a row share an arrival time, so they fall in the same load.
    """
    bookmark = bookmark or {"span": to_micros(span), "merged": []}
    if bookmark["span"] != to_micros(span):
        raise ValueError(
            f"the table is fed in loads of {timedelta(microseconds=bookmark['span'])}, not {span}"
        )
    merged = {
        start: (last_arrival, count)
        for start, last_arrival, count in bookmark["merged"]
    }

    def filter_by_arrival(start_micros: int, end_micros: int) -> DataFrame:
        return events.filter(
            col("arrived_at").between(
                *(timestamp_micros(lit(bound)) for bound in (start_micros, end_micros))
            )
        )

    bucket_stats = events.groupBy(time_bucket("arrived_at", span)).agg(
        unix_micros(F.max("arrived_at")), F.count("*")
    )
    changed_buckets = sorted(
        row for row in bucket_stats.collect() if merged.get(row[0]) != row[1:]
    )
    for start, _, _ in changed_buckets:
        if (
            start in merged
            and filter_by_arrival(start, merged[start][0]).count() != merged[start][1]
        ):
            raise ValueError(
                f"merged rows of the load from {datetime.fromtimestamp(start / 1e6, UTC)} have changed"
            )
    for start, last_arrival, count in changed_buckets:
        load = filter_by_arrival(
            merged[start][0] + 1 if start in merged else start, last_arrival
        )
        merged[start] = last_arrival, count
        yield load, bookmark | {
            "merged": [[bucket, *progress] for bucket, progress in merged.items()]
        }


def _merge_duplicates(logins: DataFrame) -> DataFrame:
    # Without an event time, identical payloads are not necessarily duplicates, so the ID must match too.
    fallback_id = when(isnull("event_time"), col("event_id"))
    # Put event_time first: Spark sorts by the grouping key here, and this column resolves most comparisons.
    dedup_key = sorted(_LOGIN_DEDUP_COLUMNS, key=lambda column: column != "event_time")
    return (
        logins.groupBy(*dedup_key, fallback_id)
        .agg(
            F.min(struct("arrived_at", "event_id")).alias("earliest"),
            F.sum("copies").alias("copies"),
        )
        .select(
            "earliest.event_id", "earliest.arrived_at", *_LOGIN_DEDUP_COLUMNS, "copies"
        )
    )


class DeduplicatedLogins:
    """Deduplicated login events, each with its earliest arrival and its occurrence count in ``copies``.

    Duplicates share an event day, so the table is partitioned by it and a merge rewrites only the
    affected partitions.
    """

    def __init__(self, folder: Folder) -> None:
        partitioning = Partitioning(
            "event_day", utc_day(coalesce("event_time", "arrived_at")).cast("string")
        )
        schema = f"{TABLE_SCHEMAS['login_events']}, copies bigint"
        self.table = MergeTable(folder, schema, _merge_duplicates, partitioning)

    def catch_up(self, logins: DataFrame, load_span: timedelta = DAY) -> None:
        """Incrementally merge unprocessed login events into the table."""
        for load, bookmark in split_incremental_loads(
            logins, load_span, self.table.bookmark()
        ):
            self.table.merge_up_to(
                load.withColumn("copies", lit(1).cast("bigint")), bookmark
            )


def compact_login_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_span: timedelta = DAY,
) -> DataFrame:
    """Incrementally merge the login archive into a deduplicated table, then compact it."""
    archive = DeduplicatedLogins(work_folder(spark, work_dir) / "compact_logins")
    archive.catch_up(read_table(spark, data_dir, "login_events"), load_span)
    archive.table.compact()
    return archive.table.read()


def _aggregate_contacts(logins: DataFrame) -> DataFrame:
    location = struct("event_time", "event_id", "geo")
    return (
        deduplicate_events(
            filter_not_null(logins, "src_ip"),
            "src_ip",
            "computer_name",
            "success",
            "event_time",
            "geo",
        )
        .groupBy("src_ip", "computer_name")
        .agg(
            F.count("*").alias("events"),
            count_if(~col("success")).alias("failures"),
            count_if("success").alias("successes"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max(when(all_not_null("event_time", "geo"), location)).alias(
                "last_located"
            ),
        )
    )


def _merge_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("src_ip", "computer_name").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("events", "failures", "successes")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_located").alias("last_located"),
    )


class SourceProfiles:
    """Cumulative login activity for each source IP.

    Profiles are stored as one row per source IP and host. This keeps the distinct host count
    exact across loads without collecting all of a scanner's hosts into a single row.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = MergeTable(folder, _CONTACT_SCHEMA, _merge_contacts)

    def catch_up(self, logins: DataFrame, load_span: timedelta = DAY) -> None:
        """Incrementally aggregate unprocessed login events and upsert them into the profiles."""
        for load, bookmark in split_incremental_loads(
            logins, load_span, self.table.bookmark()
        ):
            self.table.merge_up_to(_aggregate_contacts(load), bookmark)

    def profiles(self) -> DataFrame:
        """Return one row per source IP. ``last_geo`` is chosen by event time, so older late data cannot overwrite it."""
        return (
            self.table.read()
            .groupBy("src_ip")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("events", "failures", "successes")
                ),
                F.count("computer_name").alias("hosts"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.max("last_located")["geo"].alias("last_geo"),
            )
        )


def source_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_span: timedelta = DAY,
) -> DataFrame:
    """Incrementally upsert the profile of each source IP and save a snapshot."""
    folder = work_folder(spark, work_dir)
    profile_store = SourceProfiles(folder / "source_contacts")
    profile_store.catch_up(read_table(spark, data_dir, "login_events"), load_span)
    return save_snapshot(folder / "source_profiles", profile_store.profiles())
