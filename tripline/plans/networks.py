"""Login graph analysis: lateral movement, attack campaigns, host exposure and attacker similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from tripline.config import DEFAULT_POLICY, Policy
from tripline.detections import failed_logins
from tripline.operators.graph import connected_components, compute_earliest_arrivals
from tripline.operators.joins import lookup_table
from tripline.operators.pagerank import pagerank
from tripline.operators.similarity import find_similar_sets
from tripline.plans.archive import filter_disallowed_countries, filter_remote_logons
from tripline.sources.folders import materialize
from tripline.sources.tables import (
    deduplicate_events,
    filter_not_null,
    read_table,
    read_tables,
)


def _hosts_by_address(inventory: DataFrame) -> DataFrame:
    return inventory.selectExpr("computer_name AS node", "ip_address AS outlet")


def find_reachable_hosts(
    logins: DataFrame, inventory: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find hosts reachable by a time-ordered chain of remote logons starting in a disallowed country."""
    remote_logons = filter_remote_logons(logins).selectExpr(
        "src_ip AS outlet", "computer_name AS node", "event_time AS time", "geo"
    )
    reachable_hosts = compute_earliest_arrivals(
        starts=filter_disallowed_countries(remote_logons, policy),
        outlets=filter_not_null(_hosts_by_address(inventory), "outlet"),
        moves=filter_not_null(remote_logons, "outlet").drop("geo").distinct(),
    )
    return reachable_hosts.withColumnRenamed("node", "computer_name")


def lateral_movement_reach(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trace possible lateral movement over RDP, starting with logons from disallowed countries."""
    return find_reachable_hosts(
        *read_tables(spark, data_dir, "login_events", "host_inventory"), policy
    )


def find_campaigns(logins: DataFrame, min_failures: int = 5) -> DataFrame:
    """Label source IPs and hosts linked by repeated failed logins with their connected component (``campaign``)."""
    edges = materialize(
        deduplicate_events(
            filter_not_null(failed_logins(logins), "src_ip", "computer_name"),
            "src_ip",
            "computer_name",
        )
        .groupBy("src_ip", "computer_name")
        .agg(count("*").alias("failures"))
        .filter(col("failures") >= min_failures)
        .selectExpr(
            "'source:' || src_ip AS a", "'host:' || computer_name AS b", "failures"
        )
    )
    failures_by_source = edges.groupBy(col("a").alias("node")).agg(
        F.sum("failures").alias("sent")
    )
    members = materialize(
        connected_components(edges).join(failures_by_source, "node", "left")
    )
    campaign_stats = members.groupBy("component").agg(
        count("sent").alias("campaign_sources"),
        count_if(isnull("sent")).alias("campaign_hosts"),
        F.sum("sent").alias("campaign_failures"),
    )
    return members.join(lookup_table(campaign_stats), "component").selectExpr(
        "substring_index(node, ':', 1) AS node_kind",
        "substring(node, instr(node, ':') + 1) AS node",
        "component AS campaign",
        "campaign_sources",
        "campaign_hosts",
        "campaign_failures",
    )


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacker IPs and their target hosts into campaigns connected by shared targets."""
    return find_campaigns(read_table(spark, data_dir, "login_events"))


def compute_host_exposure(logins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute PageRank for inventoried hosts, using successful logins between them as edges."""
    successful_logins = filter_not_null(
        logins.filter("success"), "src_ip", "computer_name"
    )
    edges = successful_logins.selectExpr("src_ip AS outlet", "computer_name AS node")
    return pagerank(_hosts_by_address(inventory), edges).withColumnRenamed(
        "node", "computer_name"
    )


def host_exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by exposure to internal login traffic to prioritize hardening."""
    return compute_host_exposure(
        *read_tables(spark, data_dir, "login_events", "host_inventory")
    )


def find_similar_sources(
    logins: DataFrame, threshold: float = 0.6, min_targets: int = 5
) -> DataFrame:
    """Find all source IP pairs whose target host sets have a similarity of at least ``threshold``."""
    failures = filter_not_null(failed_logins(logins), "src_ip", "computer_name")
    targets = failures.selectExpr("src_ip AS owner", "computer_name AS item")
    pairs = find_similar_sets(targets, threshold, min_targets)
    return pairs.toDF("src_ip_a", "src_ip_b", "shared_hosts", "similarity")


def similar_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs that attack nearly the same hosts and likely belong to the same actor."""
    return find_similar_sources(read_table(spark, data_dir, "login_events"))
