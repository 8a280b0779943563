"""Login geolocation: impossible travel detection and country lookup by IP range."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    sort_array,
    struct,
    trim,
)

from tripline.config import DEFAULT_POLICY, Policy
from tripline.detections import is_disallowed
from tripline.functions.text import ipv4_number
from tripline.functions.times import HOUR, to_micros, micros_between
from tripline.operators.joins import lookup_table
from tripline.operators.ordered import with_neighbour
from tripline.sources.tables import (
    deduplicate_events,
    filter_not_null,
    on_hosts,
    read_table,
    read_tables,
)

_IP_BLOCK_BITS = 16
_MAX_IPV4_ADDRESS = 2**32 - 1


def find_country_switches(logins: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find consecutive successful logins on a host from different countries, at most ``max_gap`` apart.

    Country names are trimmed and lowercased before comparison.
    """
    successful_logins = deduplicate_events(
        on_hosts(logins).filter("success"),
        "computer_name",
        "event_time",
        lower(trim("geo")).alias("country"),
    ).filter("country != ''")
    is_switch = (col("country") != col("previous.country")) & (
        micros_between("previous.event_time", "event_time") <= to_micros(max_gap)
    )
    pairs = with_neighbour(
        successful_logins,
        ["computer_name"],
        ["event_time", "event_id"],
        "previous",
        ["country"],
    )
    return pairs.filter(is_switch).selectExpr(
        *successful_logins.columns,
        "previous.event_id AS previous_event_id",
        "previous.event_time AS previous_time",
        "previous.country AS previous_country",
    )


def country_switch_logons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag impossible travel: consecutive logins on a host from two countries within an hour."""
    return find_country_switches(read_table(spark, data_dir, "login_events"))


def with_address_range(
    df: DataFrame, ip_ranges: DataFrame, ip_col: str = "src_ip"
) -> DataFrame:
    """Add ``range_id`` and ``range_country`` from the narrowest range containing the IP address.

    Ranges may nest and overlap. They are indexed by the /16 blocks they intersect, so the lookup is
    an equi-join against at most 65,536 rows, followed by a scan of the few ranges in the matched block.
    """
    first_ip = greatest("first_ip", lit(0))
    last_ip = least("last_ip", lit(_MAX_IPV4_ADDRESS))
    blocks = sequence(
        shiftright(first_ip, _IP_BLOCK_BITS), shiftright(last_ip, _IP_BLOCK_BITS)
    )
    width = (col("last_ip").cast("decimal(20)") - col("first_ip")).alias("width")
    candidate = struct(width, "range_id", "first_ip", "last_ip", "country")
    block_index = (
        ip_ranges.filter(first_ip <= last_ip)
        .withColumn("_block", explode(blocks))
        .groupBy("_block")
        .agg(sort_array(collect_list(candidate)).alias("_candidates"))
    )
    ip_number = col("_number")
    matching_ranges = F.filter(
        "_candidates", lambda c: ip_number.between(c.first_ip, c.last_ip)
    )
    return (
        df.withColumn("_number", ipv4_number(col(ip_col)))
        .join(
            lookup_table(block_index),
            shiftright(ip_number, _IP_BLOCK_BITS) == col("_block"),
            "left",
        )
        .withColumn("_winner", get(matching_ranges, 0))
        .select(
            *df.columns,
            "_winner.range_id",
            col("_winner.country").alias("range_country"),
        )
    )


def geolocate_logins(
    logins: DataFrame, ip_ranges: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag logins from disallowed countries, falling back to the IP range's country when ``geo`` is null."""
    geolocated = with_address_range(
        deduplicate_events(filter_not_null(logins, "src_ip"), "src_ip", "geo"),
        ip_ranges,
    )
    return geolocated.withColumn(
        "violation", is_disallowed(coalesce("geo", "range_country"), policy)
    )


def geo_from_ip_ranges(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Look up countries by IP range so that logins with no country do not bypass the location rule."""
    return geolocate_logins(
        *read_tables(spark, data_dir, "login_events", "ip_ranges"), policy
    )
