"""Correlate logons with subsequent privilege, process and account events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    explode_outer,
    isnull,
    lower,
    sort_array,
    when,
)

from tripline.config import DEFAULT_POLICY, LOGON_CODE, Policy
from tripline.functions.text import host_key
from tripline.functions.times import DAY, HOUR, to_micros, micros_between, time_bucket
from tripline.operators.joins import join_within, lookup_table
from tripline.operators.nearby import summarize_nearby
from tripline.operators.ordered import join_as_of
from tripline.plans.archive import (
    DETECTION_TABLES,
    filter_disallowed_countries,
    filter_remote_logons,
    filter_rule_hits,
)
from tripline.sources.folders import materialize
from tripline.sources.tables import deduplicate_events, on_hosts, read_tables

# The ``account_privileges`` value of an account created as a local administrator.
LOCAL_ADMIN = "Local Admin"


def find_foreign_escalations(
    logins: DataFrame, privileges: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find remote logons from disallowed countries that are followed by privilege events.

    Collects the privilege and account names without joining every pair of events. A range one slot
    wide contains a name if and only if it contains the name's first or last occurrence in some
    slot, so only those occurrences are joined.
    """
    max_delay = policy.correlation_range
    escalations = summarize_nearby(
        deduplicate_events(
            filter_disallowed_countries(filter_remote_logons(logins), policy),
            "computer_name",
            "src_ip",
            "geo",
            "event_time",
        ),
        deduplicate_events(privileges, "computer_name", "event_time"),
        ["computer_name"],
        timedelta(0),
        max_delay,
        counts="privilege_count",
        earliest="first_priv_time",
    ).filter("privilege_count > 0")
    occurrences = (
        on_hosts(privileges)
        .withColumn("account", explode_outer("account_names"))
        .groupBy(
            "computer_name",
            "privilege_name",
            "account",
            time_bucket("event_time", max_delay),
        )
        .agg(
            array_distinct(array(F.min("event_time"), F.max("event_time"))).alias(
                "ends"
            )
        )
        .select(
            "computer_name",
            "privilege_name",
            "account",
            explode("ends").alias("mentioned"),
        )
    )
    return (
        join_within(
            escalations,
            occurrences,
            ["computer_name"],
            "event_time",
            "mentioned",
            max_delay,
        )
        .groupBy(*escalations.columns)
        .agg(
            sort_array(collect_set("privilege_name")).alias("privilege_names"),
            sort_array(collect_set("account")).alias("accounts"),
        )
        .withColumnRenamed("event_time", "rdp_time")
    )


def foreign_rdp_escalation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect remote desktop logons from disallowed countries that are followed by privilege events."""
    tables = read_tables(spark, data_dir, "login_events", "privilege_events")
    return find_foreign_escalations(*tables, policy)


def attribute_privileges(logins: DataFrame, privileges: DataFrame) -> DataFrame:
    """Join each privilege event to the latest logon at or before it on the same host, if any."""
    logons = logins.filter(col("event_code") == LOGON_CODE)
    attributed = join_as_of(
        deduplicate_events(privileges, "computer_name", "event_time"),
        deduplicate_events(
            logons, "computer_name", "event_time", "src_ip", "logon_type"
        ),
        ["computer_name"],
        "event_time",
        "logon",
    )
    return attributed.selectExpr(
        "event_id",
        "computer_name",
        "event_time AS priv_time",
        "logon.event_id AS logon_event_id",
        "logon.event_time AS logon_time",
        "logon.src_ip",
        "logon.logon_type",
    )


def privilege_logon_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each privilege assignment to the latest logon to identify where the user connected from."""
    return attribute_privileges(
        *read_tables(spark, data_dir, "login_events", "privilege_events")
    )


def find_alias_correlations(
    logins: DataFrame, privileges: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find logon and privilege pairs whose hostnames match only when ignoring case, hyphens and spaces.

    A logon is joined on each *other* alias of its host, so the far more numerous exact-match pairs
    are never generated.
    """
    join_key = host_key("computer_name")
    logons = deduplicate_events(
        filter_remote_logons(logins), join_key, "computer_name", "event_time"
    ).toDF("logon_event_id", "host_key", "logon_host", "rdp_time")
    privilege_events = deduplicate_events(
        on_hosts(privileges), "computer_name", "event_time"
    ).toDF("privilege_event_id", "privilege_host", "priv_time")
    host_aliases = (
        privileges.select(join_key, "computer_name")
        .toDF("host_key", "privilege_host")
        .filter("host_key != ''")
        .distinct()
    )
    aliased_logons = logons.join(lookup_table(host_aliases), "host_key").filter(
        "logon_host != privilege_host"
    )
    max_delay = policy.correlation_range
    return join_within(
        aliased_logons,
        privilege_events,
        ["privilege_host"],
        "rdp_time",
        "priv_time",
        max_delay,
    ).select(
        "logon_event_id",
        "privilege_event_id",
        "host_key",
        "logon_host",
        "privilege_host",
        "rdp_time",
        "priv_time",
    )


def host_alias_correlations(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recover the logon-to-privilege alerts missed because two logs format a hostname differently."""
    tables = read_tables(spark, data_dir, "login_events", "privilege_events")
    return find_alias_correlations(*tables, policy)


def _filter_new_admins(accounts: DataFrame) -> DataFrame:
    return accounts.filter(col("account_privileges") == LOCAL_ADMIN)


def summarize_new_admin_usage(
    accounts: DataFrame, privileges: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Return each new local administrator's privilege event count and first use, up to ``within`` after creation."""
    admins = deduplicate_events(
        _filter_new_admins(accounts), "computer_name", "new_account_name", "event_time"
    )
    exploded_privileges = privileges.withColumn("name", explode("account_names"))
    usage = summarize_nearby(
        admins.withColumn("account", lower("new_account_name")),
        deduplicate_events(
            exploded_privileges,
            "computer_name",
            "event_time",
            lower("name").alias("account"),
        ),
        ["computer_name", "account"],
        timedelta(0),
        within,
        counts="uses",
        earliest="first_use",
    )
    return usage.drop("account").withColumnRenamed("event_time", "created_at")


def new_admin_account_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on new local administrators, and show how they use privileges in their first day."""
    return summarize_new_admin_usage(
        *read_tables(spark, data_dir, "account_events", "privilege_events")
    )


def find_attack_chains(
    logins: DataFrame,
    processes: DataFrame,
    privileges: DataFrame,
    accounts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    within: timedelta = HOUR,
) -> DataFrame:
    """Match each remote logon to the next privilege event, suspicious process and new administrator.

    Each stage must occur at or after the previous one, and no more than ``within`` after the logon.
    """

    def add_next_stage(
        chains: DataFrame, prev_stage_col: str, events: DataFrame, stage_col: str
    ) -> DataFrame:
        anchors = chains.withColumn("event_time", col(prev_stage_col))
        timestamps = events.select("computer_name", "event_time").distinct()
        matched = summarize_nearby(
            anchors,
            timestamps,
            ["computer_name"],
            timedelta(0),
            within,
            earliest=stage_col,
        )
        is_in_range = micros_between("rdp_time", stage_col) <= to_micros(within)
        return matched.withColumn(stage_col, when(is_in_range, col(stage_col))).drop(
            "event_time"
        )

    chains = deduplicate_events(
        filter_remote_logons(logins),
        "computer_name",
        col("event_time").alias("rdp_time"),
    )
    chains = add_next_stage(chains, "rdp_time", privileges, "priv_time").filter(
        "priv_time IS NOT NULL"
    )
    chains = add_next_stage(
        materialize(chains),
        "priv_time",
        filter_rule_hits(processes, policy),
        "process_time",
    )
    chains = add_next_stage(
        materialize(chains),
        "process_time",
        _filter_new_admins(accounts),
        "account_time",
    )
    stage_count = (
        when(isnull("process_time"), 2).when(isnull("account_time"), 3).otherwise(4)
    )
    return chains.withColumn("stages", stage_count)


def attack_chain(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trace each remote logon through the stages of an attack on its host."""
    return find_attack_chains(
        *read_tables(spark, data_dir, *DETECTION_TABLES, "account_events"), policy
    )
