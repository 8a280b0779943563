"""Enforce the archive's retention period while preserving evidence."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    ifnull,
    isnull,
    lit,
    timestamp_micros,
    when,
    zeroifnull,
)

from tripline.functions.times import (
    DAY,
    MINUTE,
    WEEK,
    interval,
    to_micros,
    time_bucket,
    utc_day,
)
from tripline.operators.joins import lookup_table, flag_possible_matches, union_all
from tripline.plans.archive import ARCHIVE_TABLES, event_host, get_latest_verdicts
from tripline.plans.upkeep import split_incremental_loads
from tripline.sources.folders import Folder, materialize_measured, work_folder
from tripline.sources.tables import TABLE_SCHEMAS, filter_not_null, read_table
from tripline.sources.versioned import MergeTable, Partitioning

# Default cutoff: events that arrived before this timestamp expire.
RETENTION_CUTOFF = datetime(2026, 3, 16, tzinfo=UTC)

_EVENT_COLUMNS = (
    column
    for table in ARCHIVE_TABLES.values()
    for column in TABLE_SCHEMAS[table].split(", ")
)
_SCHEMA = ", ".join(
    [
        *dict.fromkeys(_EVENT_COLUMNS),
        "event_kind string, host string, held boolean, expired bigint",
    ]
)
# Exceeds the time range of any archive, so all new events form a single load.
_SINGLE_LOAD_SPAN = 100_000 * DAY
# Limits each task to a number of events it can deduplicate in memory.
_EVENTS_PER_TASK = 400_000
# Skew detection: the sample fraction, and the number of sampled duplicates that makes an event ID a hot key.
_FLOOD_SAMPLE, _FLOOD_COPIES = 0.001, 10


def _deduplicate_and_partition_by_arrival(
    log: DataFrame, n_rows: int, min_partitions: int
) -> DataFrame:
    """Deduplicate rows and range-partition them by arrival time in a single shuffle.

    All duplicates of an event land in the same partition, so hot keys are deduplicated first to
    avoid skew. Which keys the sample identifies as hot never affects the result.
    """
    if n_rows > _EVENTS_PER_TASK:
        sample_counts = (
            log.select("event_id")
            .sample(_FLOOD_SAMPLE, seed=0)
            .groupBy("event_id")
            .count()
        )
        hot_keys, n_hot_keys = materialize_measured(
            sample_counts.filter(col("count") >= _FLOOD_COPIES)
        )
        if n_hot_keys:
            unskewed, skewed = (
                log.join(broadcast(hot_keys), "event_id", how)
                for how in ("left_anti", "left_semi")
            )
            log = union_all([unskewed, skewed.distinct()])
    return log.repartitionByRange(
        max(min_partitions, n_rows // _EVENTS_PER_TASK + 1), "arrived_at", "event_id"
    ).distinct()


def _union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (
        log.withColumns({"event_kind": lit(kind), "host": event_host(kind)})
        for kind, log in logs.items()
    )
    return union_all(tagged)


class RetainedArchive:
    """A table of events from all logs, partitioned by arrival day, with expired events rolled up into counts.

    A rollup row has ``expired`` set. It is stored in the same partition as the events it replaces,
    so the replacement is a single commit.
    """

    def __init__(
        self, folder: Folder, evidence_window: timedelta = 10 * MINUTE
    ) -> None:
        self._day = utc_day("arrived_at").cast("string")
        self._reach = evidence_window
        self.table = MergeTable(
            folder, _SCHEMA, lambda df: df, Partitioning("arrival_day", self._day)
        )

    def catch_up(self, logs: Mapping[str, DataFrame]) -> None:
        """Deduplicate and store the events that arrived since the last call. ``logs`` is keyed by event kind.

        The logs must still contain all previously stored events; otherwise this raises an error.
        """
        for load, bookmark in split_incremental_loads(
            _union_logs(logs), _SINGLE_LOAD_SPAN, self.table.bookmark()
        ):
            row_counts = dict(load.groupBy("event_kind").count().collect())
            partitioned_logs = {}
            n_cores = load.sparkSession.sparkContext.defaultParallelism
            for kind, n_rows in row_counts.items():
                # Prune to the log's own columns before the shuffle; they are fewer than half of the table's.
                log = load.filter(col("event_kind") == kind).select(*logs[kind].columns)
                partitioned_logs[kind] = _deduplicate_and_partition_by_arrival(
                    log, n_rows, n_cores * n_rows // sum(row_counts.values()) + 1
                )
            self.table.place_up_to(_union_logs(partitioned_logs), bookmark)
        self.table.compact()

    def enforce(self, cutoff: datetime, verdicts: DataFrame) -> None:
        """Expire non-evidence events that arrived before ``cutoff``, rewriting only the affected partitions."""
        stored = self.table.read()
        is_before_cutoff = col("arrived_at") < cutoff
        days = [
            day
            for (day,) in stored.filter(is_before_cutoff & isnull("expired"))
            .select(self._day)
            .distinct()
            .collect()
        ]
        if not days:
            return
        affected = stored.filter(
            (col("arrived_at") < cutoff + DAY) & self._day.isin(days)
        )
        flagged = self._with_evidence(affected, verdicts)
        is_evidence = col("is_evidence")
        should_retain = isnull("expired") & (is_evidence | ~is_before_cutoff)
        retained = (
            flagged.filter(should_retain)
            .withColumn("held", col("held").eqNullSafe(True) | is_before_cutoff)
            .select(*stored.columns)
        )
        expired_counts = (
            flagged.filter(~should_retain)
            .groupBy(
                "event_kind",
                "host",
                timestamp_micros(time_bucket("arrived_at", DAY)).alias("arrived_at"),
            )
            .agg(F.sum(ifnull("expired", lit(1))).alias("expired"))
        )
        self.table.replace(union_all([retained, expired_counts]), only=days)

    def _with_evidence(self, events: DataFrame, verdicts: DataFrame) -> DataFrame:
        """Add ``is_evidence``: true for confirmed malicious events and same-host events in their evidence window."""
        event_key = ["event_kind", "event_id"]
        event_time = col("event_time")
        confirmed = lookup_table(get_latest_verdicts(verdicts).filter("label"))
        bucket = time_bucket(event_time, self._reach)
        bucket_offset = col("step")
        # An evidence window spans the end of the previous time bucket, the event's own, and the start of the next.
        evidence_ranges = lookup_table(
            flag_possible_matches(
                filter_not_null(self.table.read(), "host", "event_time"),
                confirmed.select(*event_key),
                "may_be_confirmed",
            )
            .filter("may_be_confirmed")
            .join(confirmed, event_key, "left_semi")
            .withColumn("step", explode(lit([-1, 0, 1]).cast("array<bigint>")))
            .groupBy(
                "host", (bucket + bucket_offset * to_micros(self._reach)).alias("slot")
            )
            .agg(
                F.max(
                    when(bucket_offset >= 0, event_time + interval(self._reach))
                ).alias("until"),
                F.min(
                    when(bucket_offset < 0, event_time - interval(self._reach))
                ).alias("since"),
            )
        )
        is_evidence = (
            col("label") | (event_time <= col("until")) | (event_time >= col("since"))
        )
        # Prefilter: most events cannot be evidence and skip the joins, which shuffle once the lookup tables are large.
        events = flag_possible_matches(
            events.withColumn("slot", bucket),
            evidence_ranges.select("host", "slot"),
            "may_be_covered",
        )
        events = flag_possible_matches(
            events, confirmed.select(*event_key), "may_be_confirmed"
        )
        is_candidate = col("may_be_covered") | col("may_be_confirmed")
        candidates = (
            events.filter(is_candidate)
            .join(confirmed, event_key, "left")
            .join(evidence_ranges, ["host", "slot"], "left")
            .withColumn("is_evidence", is_evidence.eqNullSafe(True))
        )
        return union_all(
            [
                candidates,
                events.filter(~is_candidate).withColumn("is_evidence", lit(False)),
            ]
        )

    def summary(self) -> DataFrame:
        """Count ``expired``, ``held`` (as evidence) and ``recent`` events per kind, arrival day and host."""
        return (
            self.table.read()
            .groupBy(
                "event_kind",
                utc_day("arrived_at").alias("arrival_day"),
                col("host").alias("computer_name"),
            )
            .agg(
                zeroifnull(F.sum("expired")).alias("expired"),
                count_if("held").alias("held"),
                (count("event_id") - count_if("held")).alias("recent"),
            )
        )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Roll up old events into daily counts, retaining the evidence around confirmed attacks.

    Events more than a week older than the cutoff expire first, so a large backlog commits before the final week.
    """
    archive = RetainedArchive(work_folder(spark, work_dir) / "retained_archive")
    archive.catch_up(
        {
            kind: read_table(spark, data_dir, table)
            for kind, table in ARCHIVE_TABLES.items()
        }
    )
    for batch_cutoff in (cutoff - WEEK, cutoff):
        archive.enforce(batch_cutoff, read_table(spark, data_dir, "analyst_verdicts"))
    return archive.summary()
