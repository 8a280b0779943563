"""Reconstruct host activity: logon sessions, event timelines and process trees."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, when

from tripline import config
from tripline.functions.text import program_name
from tripline.functions.times import seconds_between
from tripline.operators.graph import find_roots
from tripline.operators.joins import union_all
from tripline.operators.ordered import join_as_of, with_neighbour, with_running_totals
from tripline.plans.archive import TIMED_TABLES
from tripline.sources.folders import save_snapshot, work_folder
from tripline.sources.tables import (
    deduplicate_events,
    filter_not_null,
    on_hosts,
    read_table,
)

# Maps each event kind to its host column and its most descriptive detail column.
_HOST_AND_DETAIL = {
    "login": ("computer_name", "src_ip"),
    "process": ("computer_name", "new_process_name"),
    "privilege": ("computer_name", "privilege_name"),
    "account": ("computer_name", "new_account_name"),
    "install": ("account_name", "service_name"),
}
# Programs that open documents and can therefore run macros.
DOCUMENT_PROGRAMS = ("winword.exe", "excel.exe")


def build_interactive_sessions(logins: DataFrame) -> DataFrame:
    """Build one session per console or remote logon, ending at the host's next such logon or next logoff."""
    event_code = col("event_code")
    is_logon = (event_code == config.LOGON_CODE) & col("logon_type").isin(
        config.CONSOLE_LOGON, config.REMOTE_DESKTOP_LOGON
    )
    boundaries = deduplicate_events(
        on_hosts(logins).filter(is_logon | (event_code == config.LOGOFF_CODE)),
        "computer_name",
        "src_ip",
        "logon_type",
        col("event_time").alias("start_time"),
        when(is_logon, "logon").otherwise("logoff").alias("mark"),
    )
    pairs = with_neighbour(
        boundaries,
        ["computer_name"],
        ["start_time", "event_id"],
        "next",
        ["mark"],
        following=True,
    )
    return pairs.filter("mark = 'logon'").select(
        *boundaries.drop("mark").columns,
        col("next.start_time").alias("end_time"),
        col("next.mark").alias("ended_by"),
        seconds_between("start_time", "next.start_time").alias("duration_seconds"),
    )


def logon_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair console and remote logons with logoffs to get the sessions on each host."""
    return build_interactive_sessions(read_table(spark, data_dir, "login_events"))


def build_timelines(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Assign 1-based sequence numbers to each host's events across ``logs``, which is keyed by event kind.

    Events with a null event time fall back to their arrival time.
    """

    def normalize_log(kind: str, log: DataFrame) -> DataFrame:
        host_column, detail_column = _HOST_AND_DETAIL[kind]
        return filter_not_null(log, host_column).select(
            col(host_column).alias("computer_name"),
            lit(kind).alias("event_kind"),
            "event_id",
            coalesce("event_time", "arrived_at").alias("happened_at"),
            col(detail_column).alias("detail"),
        )

    events = union_all(
        normalize_log(kind, log) for kind, log in logs.items()
    ).distinct()
    sort_keys = ["happened_at", "event_kind", "event_id"]
    return with_running_totals(
        events, ["computer_name"], sort_keys, seq_no=(F.sum, lit(1))
    ).select(
        "computer_name", "seq_no", "event_kind", "event_id", "happened_at", "detail"
    )


def host_timeline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a sequenced timeline of each host's events from all logs, for use in investigations."""
    logs = {
        kind: read_table(spark, data_dir, table) for kind, table in TIMED_TABLES.items()
    }
    return save_snapshot(
        work_folder(spark, work_dir) / "host_timelines", build_timelines(logs)
    )


def build_process_trees(
    processes: DataFrame, document_programs: Collection[str] = DOCUMENT_PROGRAMS
) -> DataFrame:
    """Resolve each process event's parent, root and depth, and whether any ancestor is a document program.

    The logs have no process IDs, so the parent is inferred with an as-of join: it is the latest
    strictly earlier launch of the event's creator program on the same host.
    """
    host_events = on_hosts(processes)
    host_time_columns = ("computer_name", "event_time")
    with_parents = join_as_of(
        deduplicate_events(
            host_events, *host_time_columns, lower("process_creator").alias("program")
        ),
        deduplicate_events(
            host_events,
            *host_time_columns,
            program_name("new_process_name").alias("program"),
        ),
        ["computer_name", "program"],
        "event_time",
        "creator",
        strictly_before=True,
    )
    forest = with_parents.select(
        col("event_id").alias("node"),
        col("creator.event_id").alias("parent"),
        (isnotnull("creator") & col("program").isin(*document_programs)).alias(
            "parent_marked"
        ),
    )
    return find_roots(forest).toDF(
        "event_id", "parent_event_id", "root_event_id", "depth", "from_document"
    )


def process_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild process trees, tracing each process to its root and flagging descendants of document programs."""
    return build_process_trees(read_table(spark, data_dir, "process_events"))
