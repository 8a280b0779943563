"""Threat hunting queries over command lines and program paths."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    lower,
    regexp_extract,
    struct,
    when,
)

from tripline.config import DEFAULT_POLICY, HARMLESS_SEVERITY, Policy
from tripline.functions.text import (
    decode_utf16_base64,
    folder_name,
    has_path_part,
    program_name,
)
from tripline.operators.joins import lookup_table
from tripline.plans.archive import with_process_severity
from tripline.sources.tables import deduplicate_events, filter_not_null, read_table

# Indicators of remote execution, credential dumping, scheduled tasks and encoded scripts.
COMMAND_INDICATORS = ("psexec", "wmic", "lsass.exe", "schtasks", "-enc")

_ENCODED_ARGUMENT_PATTERN = r"(?i)(?:\A|[ \t])-enc[ \t]+([^ \t]+)"


def flag_command_lines(
    processes: DataFrame,
    indicators: Collection[str] = COMMAND_INDICATORS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return process launches whose command line contains an indicator (case-insensitive).

    ``rule_alert`` indicates whether the parent process rules also flag the launch.
    """
    command_line = lower("process_command_line")
    conditions = {
        term: command_line.contains(term)
        for term in sorted({term.lower() for term in indicators})
    }
    matched_indicators = array_compact(
        array(*(when(is_match, term) for term, is_match in conditions.items()))
    )
    return deduplicate_events(
        with_process_severity(
            processes.filter(reduce(operator.or_, conditions.values())), policy
        ),
        "event_time",
        "computer_name",
        matched_indicators.alias("indicators"),
        (col("severity") != HARMLESS_SEVERITY).alias("rule_alert"),
    )


def suspicious_command_lines(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Search all command lines for indicators of well-known attack tools."""
    return flag_command_lines(
        read_table(spark, data_dir, "process_events"), policy=policy
    )


def extract_encoded_commands(processes: DataFrame) -> DataFrame:
    """Extract the first ``-enc`` argument of each command line and decode it if it is valid Base64 UTF-16."""
    encoded_arg = regexp_extract(
        "process_command_line", _ENCODED_ARGUMENT_PATTERN, 1
    ).alias("encoded")
    encoded_commands = deduplicate_events(
        processes, "computer_name", encoded_arg
    ).filter("encoded != ''")
    return encoded_commands.withColumn("decoded", decode_utf16_base64(col("encoded")))


def decode_encoded_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode scripts passed as encoded command-line arguments."""
    return extract_encoded_commands(read_table(spark, data_dir, "process_events"))


def find_masquerading_processes(processes: DataFrame) -> DataFrame:
    """Find launches from a temp folder of programs that most often run from a non-temp folder."""
    path = lower("new_process_name")
    launches = processes.filter(col("new_process_name").contains("\\")).withColumns(
        {"program": program_name(path), "folder": folder_name(path)}
    )
    baseline_folders = (
        deduplicate_events(launches, "program", "folder")
        .groupBy("program", "folder")
        .agg((-count("*")).alias("rarity"))
        .groupBy("program")
        .agg(F.min(struct("rarity", "folder")).alias("usual"))
        .selectExpr(
            "program", "usual.folder AS usual_folder", "-usual.rarity AS usual_launches"
        )
        .filter(~has_path_part("usual_folder", "temp"))
    )
    temp_folder_launches = deduplicate_events(
        launches.filter(has_path_part("folder", "temp")),
        "computer_name",
        "program",
        "folder",
    )
    return temp_folder_launches.join(lookup_table(baseline_folders), "program").select(
        *temp_folder_launches.columns, "usual_folder", "usual_launches"
    )


def masquerading_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect masquerading: temp folder executables named after programs that normally run elsewhere."""
    return find_masquerading_processes(read_table(spark, data_dir, "process_events"))


def find_rare_child_processes(
    processes: DataFrame, max_pair_hosts: int = 2, min_parent_hosts: int = 10
) -> DataFrame:
    """Find parent-child process pairs seen on few hosts, where the parent is seen on many."""
    host_pair_stats = (
        deduplicate_events(
            filter_not_null(
                processes, "computer_name", "process_creator", "new_process_name"
            ),
            lower("process_creator").alias("parent"),
            program_name("new_process_name").alias("program"),
            "computer_name",
            "event_time",
        )
        .groupBy("parent", "program", "computer_name")
        .agg(count("*").alias("launches"), F.min("event_time").alias("first_seen"))
    )
    common_parents = (
        filter_not_null(processes, "new_process_name")
        .groupBy(lower("process_creator").alias("parent"))
        .agg(count_distinct("computer_name").alias("parent_hosts"))
        .filter(col("parent_hosts") >= min_parent_hosts)
    )
    return (
        host_pair_stats.groupBy("parent", "program")
        .agg(
            count("*").alias("pair_hosts"),
            F.sum("launches").alias("launches"),
            F.min("first_seen").alias("first_seen"),
        )
        .filter(col("pair_hosts") <= max_pair_hosts)
        .join(lookup_table(common_parents), "parent")
        .select(
            "parent", "program", "pair_hosts", "parent_hosts", "launches", "first_seen"
        )
    )


def rare_parent_child_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare child processes of common parents as candidates for new process rules."""
    return find_rare_child_processes(read_table(spark, data_dir, "process_events"))
