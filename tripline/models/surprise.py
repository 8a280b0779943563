"""Score parent-child process launches by surprisal, using a model fitted once and applied to the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, lower
from pyspark.sql.streaming import StreamingQuery

from tripline.config import PROCESS_TOPIC
from tripline.functions.text import program_name
from tripline.operators.joins import lookup_table
from tripline.sources.folders import load_snapshot, save_snapshot
from tripline.sources.messages import parse_processes
from tripline.sources.tables import deduplicate_events, filter_not_null, read_table
from tripline.streaming.context import StreamContext, await_all

SURPRISE_SCHEMA = (
    "record_id bigint, parent string, program string, pair_count bigint, parent_count bigint, "
    "surprise double"
)


def launch_counts(processes: DataFrame) -> DataFrame:
    """Count the archived launches of each ``(parent, program)`` pair as ``pair_count``."""
    launches = deduplicate_events(
        filter_not_null(processes, "process_creator", "new_process_name"),
        lower("process_creator").alias("parent"),
        program_name("new_process_name").alias("program"),
    )
    return launches.groupBy("parent", "program").agg(count("*").alias("pair_count"))


def score_surprise(processes: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Score batch or streaming process messages by their negative log probability.

    Uses add-one (Laplace) smoothing, with one extra category for all unseen programs.
    """
    n_programs = pair_counts.select("program").distinct().count()
    parent_counts = pair_counts.groupBy("parent").agg(
        F.sum("pair_count").alias("parent_count")
    )
    inverse_probability = (col("parent_count") + n_programs + 1) / (
        col("pair_count") + 1
    )
    return (
        filter_not_null(processes, "ProcessCreator", "NewProcessName")
        .select(
            "record_id",
            lower("ProcessCreator").alias("parent"),
            program_name("NewProcessName").alias("program"),
        )
        .join(lookup_table(pair_counts), ["parent", "program"], "left")
        .join(lookup_table(parent_counts), "parent", "left")
        .fillna(0, ["pair_count", "parent_count"])
        .select("record_id", "parent", "program", "pair_count", "parent_count")
        .withColumn("surprise", log(inverse_probability))
    )


def start_surprise_scoring(context: StreamContext, data_dir: str) -> StreamingQuery:
    """Start a query that appends each live process launch and its score to the ``process_surprise`` table.

    The first run computes ``launch_counts`` from the archive in ``data_dir``. Restarts load the latest
    snapshot, so scores stay comparable until a new snapshot is saved.
    """
    folder = context.outputs / "launch_counts"
    if folder.names():
        pair_counts = load_snapshot(folder)
    else:
        pair_counts = save_snapshot(
            folder, launch_counts(read_table(context.spark, data_dir, "process_events"))
        )
    processes = parse_processes(context.subscribe(PROCESS_TOPIC))
    return context.append("process_surprise", score_surprise(processes, pair_counts))


def process_surprise_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Learn parent-child launch frequencies and score live process launches by surprisal."""
    context = StreamContext.recorded(spark, data_dir, work_dir)
    await_all([start_surprise_scoring(context, data_dir)])
    return context.read("process_surprise", SURPRISE_SCHEMA)
