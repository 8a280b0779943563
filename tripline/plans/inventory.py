"""Reconcile the host inventory against the hosts seen in the logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    sort_array,
    when,
)

from tripline.functions.text import host_key
from tripline.operators.joins import union_all
from tripline.plans.archive import TIMED_TABLES, event_host
from tripline.sources.tables import deduplicate_events, read_table


def reconcile_hosts(inventory: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per normalized host name, with its match status and the logs it is missing from."""
    event_dfs = (
        deduplicate_events(
            log, event_host(log_type).alias("name"), "arrived_at"
        ).withColumn("log", lit(log_type))
        for log_type, log in logs.items()
    )
    name_stats = (
        union_all([*event_dfs, inventory.selectExpr("computer_name AS name")])
        .groupBy("name")
        .agg(
            bool_or(isnull("log")).alias("is_listed"),
            count("log").alias("events"),
            collect_set("log").alias("logs"),
            F.min("arrived_at").alias("first_heard"),
            F.max("arrived_at").alias("last_heard"),
        )
    )
    in_inventory = col("is_listed")
    has_events = col("events") > 0

    def collect_names(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("name"))))

    status = (
        when(~bool_or(has_events), "unheard")
        .when(bool_or(in_inventory), "known")
        .otherwise("unlisted")
    )
    return (
        name_stats.withColumn("host_key", host_key("name"))
        .filter("host_key != ''")
        .groupBy("host_key")
        .agg(
            status.alias("status"),
            collect_names(in_inventory).alias("inventory_names"),
            collect_names(has_events).alias("logged_names"),
            array_except(lit(sorted(logs)), flatten(collect_set("logs"))).alias(
                "missing_logs"
            ),
            F.sum("events").alias("events"),
            F.sum(when(in_inventory, 0).otherwise(col("events"))).alias(
                "unmatched_events"
            ),
            F.min("first_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
        )
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts missing from the inventory, inventoried hosts with no events, and missing logs per host."""
    logs = {
        log_type: read_table(spark, data_dir, table)
        for log_type, table in TIMED_TABLES.items()
    }
    return reconcile_hosts(read_table(spark, data_dir, "host_inventory"), logs)
