"""Score first-time accesses by how dissimilar the source IP is to the host's usual users.

An IP's *profile* is the weighted vector of hosts it accesses, and a host's *audience* is the sum of
its users' profiles. Both are compared as fixed-length random projections, which approximately preserve
cosine similarity. They are plain sums, so the cost of a widely used gateway is linear in its number
of links, and IPs are never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    log,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripline.functions.text import host_key, is_private_address
from tripline.models.projections import (
    cosine_similarity,
    vector_norm,
    stored_size,
    sum_host_vectors,
    sum_vectors,
)
from tripline.operators.joins import lookup_table
from tripline.sources.folders import Folder, materialize, save_snapshot, work_folder
from tripline.sources.messages import parse_logins
from tripline.sources.tables import deduplicate_events, read_tables
from tripline.sources.topics import ARRIVAL_ORDER


def _filter_internal_logins(logins: DataFrame) -> DataFrame:
    internal_logins = logins.filter(col("success") & is_private_address(col("src_ip")))
    return internal_logins.withColumn("host", host_key("computer_name")).filter(
        "host != ''"
    )


@dataclass(frozen=True)
class AccessModel:
    """Historical access patterns: known IP-to-host ``links``, IP ``profiles`` and host ``audiences``."""

    links: DataFrame
    profiles: DataFrame
    audiences: DataFrame

    @classmethod
    def learn(cls, logins: DataFrame, folder: Folder) -> AccessModel:
        """Fit the model on the archive's successful internal logins and save it to ``folder``.

        A link's weight increases with its login count and decreases with the number of IPs that use its host.
        """
        internal_logins = deduplicate_events(
            _filter_internal_logins(logins), "src_ip", "host"
        )
        links = save_snapshot(
            folder / "links", internal_logins.groupBy("src_ip", "host").count()
        )
        smoothed_ip_count = links.agg(count_distinct("src_ip") + 1).scalar()
        hosts_per_ip = materialize(
            links.groupBy("src_ip").agg(count("*").alias("n_hosts"))
        )
        sized_links = materialize(links.join(hosts_per_ip, "src_ip"))
        host_stats = sized_links.groupBy("host").agg(
            count("*").alias("users"), F.sum(stored_size("n_hosts")).alias("size")
        )
        hosts = lookup_table(
            host_stats.withColumn("host_popularity", col("users") / smoothed_ip_count)
        )
        weight = (log1p("count") * -log("host_popularity")).alias("weight")
        weighted_links = materialize(
            sized_links.join(hosts, "host").select(
                "src_ip", "host", "n_hosts", "size", weight
            )
        )
        profiles = sum_host_vectors(
            weighted_links.withColumn("size", col("n_hosts")), "src_ip"
        ).toDF("src_ip", "profile")
        profiles = save_snapshot(
            folder / "profiles", profiles.withColumn("length", vector_norm("profile"))
        )
        # Normalize profiles to unit length so that a very active IP does not dominate the audience.
        audience_terms = weighted_links.join(
            profiles.withColumnRenamed("profile", "vector").hint("merge"), "src_ip"
        )
        audiences = sum_vectors(
            audience_terms.withColumn("weight", try_divide("weight", "length")),
            "host",
            "src_ip",
        )
        audiences = audiences.toDF("host", "audience").join(
            hosts.select("host", "host_popularity"), "host"
        )
        return cls(links, profiles, save_snapshot(folder / "audiences", audiences))

    def score(self, accesses: DataFrame, inventory: DataFrame) -> DataFrame:
        """Return the ``(src_ip, host)`` rows that are not known links, scored from 0 to 1.

        An access scores high if the IP has low ``affinity`` with the host's audience and the
        host is not widely used. Affinity is null for an IP or host without history and is scored as zero
        affinity. An IP that accesses its own host, according to the inventory, scores 0.
        """
        inventory_hosts = inventory.groupBy(
            host_key("computer_name").alias("host")
        ).agg(
            collect_set("ip_address").alias("addresses"),
            F.min("host_role").alias("host_role"),
        )
        is_own_host = array_contains("addresses", col("src_ip"))
        return (
            accesses.join(self.links, ["src_ip", "host"], "left_anti")
            .join(self.profiles, "src_ip", "left")
            .join(
                materialize(self.audiences.join(inventory_hosts, "host", "full")),
                "host",
                "left",
            )
            .withColumn("host_popularity", zeroifnull("host_popularity"))
            .withColumn("affinity", cosine_similarity("profile", "audience"))
            .withColumn(
                "score",
                when(is_own_host, 0.0).otherwise(
                    (1 - zeroifnull("affinity")) * (1 - col("host_popularity"))
                ),
            )
            .select(
                *accesses.columns, "host_role", "host_popularity", "affinity", "score"
            )
        )


def get_first_accesses(records: DataFrame) -> DataFrame:
    """Return the first successful login for each internal IP and host in the topic records."""
    logins = parse_logins(records, mentioning="true").withColumnRenamed(
        "ComputerName", "computer_name"
    )
    return (
        _filter_internal_logins(logins)
        .groupBy("src_ip", "host")
        .agg(F.min(struct(*ARRIVAL_ORDER, "computer_name")).alias("first"))
        .select(
            "src_ip",
            "host",
            "first.computer_name",
            "first.record_id",
            "first.arrived_at",
        )
    )


def unusual_access_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each first-time access in the live feed by how much it deviates from peer access patterns."""
    table_names = ("login_events", "topic_records", "host_inventory")
    logins, records, inventory = read_tables(spark, data_dir, *table_names)
    model = AccessModel.learn(logins, work_folder(spark, work_dir) / "access_model")
    return model.score(get_first_accesses(records), inventory).drop("host")
