"""Apply, audit and evaluate process rules from the policy or from a large site-specific rule table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripline.config import DEFAULT_POLICY, HARMLESS_SEVERITY, Policy, ProcessRule
from tripline.detections import rule_matches
from tripline.operators.joins import lookup_table
from tripline.plans.archive import get_event_labels, filter_rule_hits
from tripline.sources.tables import deduplicate_events, read_table, read_tables


def process_alerts_child_match(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the process rules with child matching enabled, so that benign launches do not alert."""
    processes = read_table(spark, data_dir, "process_events")
    return deduplicate_events(
        filter_rule_hits(processes, replace(policy, match_child=True)),
        "event_time",
        "computer_name",
        "process_creator",
        "new_process_name",
        "severity",
        "mitre_technique",
    )


def _with_rules(processes: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Add ``rules`` (all rules for the event's parent process) and ``matches`` (those that fully match).

    Both arrays are sorted by ``rule_no`` descending. Rules are grouped by parent to avoid join fan-out.
    """
    rule = struct(
        "rule_no", lower("child_contains").alias("child"), "severity", "technique"
    )
    rules_by_parent = rules.groupBy(lower("parent_name").alias("parent")).agg(
        sort_array(collect_list(rule), asc=False).alias("rules")
    )
    matches = F.filter(
        "rules", lambda r: r.child.isNull() | col("path").contains(r.child)
    )
    normalized_columns = {
        "parent": lower("process_creator"),
        "path": lower("new_process_name"),
    }
    return (
        processes.withColumns(normalized_columns)
        .join(lookup_table(rules_by_parent), "parent", how)
        .withColumn("matches", matches)
    )


def classify_with_rules(processes: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each process event by the matching rule with the highest ``rule_no``."""
    top_match = get("matches", 0)
    return deduplicate_events(
        _with_rules(processes, rules, "left"),
        top_match["rule_no"].alias("rule_no"),
        coalesce(top_match["severity"], lit(HARMLESS_SEVERITY)).alias("severity"),
        top_match["technique"].alias("technique"),
        zeroifnull(array_size("matches")).cast("bigint").alias("matched_rules"),
    )


def classify_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each process event using the site's ordered rule table; the last match takes precedence."""
    return classify_with_rules(
        *read_tables(spark, data_dir, "process_events", "process_rules")
    )


def compute_rule_coverage(processes: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's parent matches, full matches, fully matched hosts and highest-precedence matches."""
    event_rule_pairs = (
        deduplicate_events(
            _with_rules(processes, rules, "inner"),
            "computer_name",
            col("rules.rule_no").alias("tried"),
            col("matches.rule_no").alias("matched"),
        )
        .withColumn("rule_no", explode("tried"))
        .withColumn("is_hit", array_contains("matched", col("rule_no")))
    )
    counts = event_rule_pairs.groupBy("rule_no").agg(
        count("*").alias("parent_hits"),
        count_if("is_hit").alias("full_hits"),
        count_distinct(when(col("is_hit"), col("computer_name"))).alias("hosts"),
        count_if(get("matched", 0) == col("rule_no")).alias("wins"),
    )
    return rules.select("rule_no").join(counts, "rule_no", "left").fillna(0)


def rule_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule in the table fires, to identify unused and shadowed rules."""
    return compute_rule_coverage(
        *read_tables(spark, data_dir, "process_events", "process_rules")
    )


def evaluate_rules(
    processes: DataFrame, verdicts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each rule's precision and recall against analyst verdicts, with and without child matching.

    All variants are evaluated in one pass. Only the match flags are shuffled, not the process paths.
    """
    variants = [
        (rule, match_child)
        for rule in policy.process_rules
        for match_child in (False, True)
    ]
    parent = lower("process_creator")
    child = lower("new_process_name")
    label = col("label")
    match_flags = (
        rule_matches(rule, parent, child, match_child).alias(f"fires_{index}")
        for index, (rule, match_child) in enumerate(variants)
    )

    def build_metrics(is_match: Column, rule: ProcessRule, match_child: bool) -> Column:
        true_positives = count_if(is_match & label)
        false_positives = count_if(is_match & ~label)
        return struct(
            lit(rule.parent).alias("parent_name"),
            lit(match_child).alias("match_child"),
            count_if(is_match).alias("alerts"),
            true_positives.alias("true_alerts"),
            false_positives.alias("false_alerts"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "alert_precision"
            ),
            try_divide(true_positives, count_if(label)).alias("alert_recall"),
        )

    metrics = (
        build_metrics(col(f"fires_{index}"), *variant)
        for index, variant in enumerate(variants)
    )
    return (
        deduplicate_events(processes, *match_flags)
        .join(get_event_labels(verdicts, "process"), "event_id", "left")
        .agg(array(*metrics).alias("reports"))
        .select(inline("reports"))
    )


def rule_precision_by_verdict(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate the process rules against analyst verdicts, with and without child matching."""
    tables = read_tables(spark, data_dir, "process_events", "analyst_verdicts")
    return evaluate_rules(*tables, policy)
