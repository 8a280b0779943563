"""Dashboard queries: payload metadata, recent records and per-topic summaries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tripline import config
from tripline.functions.payloads import is_json, json_string, with_json_fields
from tripline.operators.joins import union_all
from tripline.operators.ordered import top_per_group
from tripline.sources.tables import literal_table
from tripline.sources.topics import ARRIVAL_ORDER


def add_payload_metadata(records: DataFrame) -> DataFrame:
    """Add ``payload_kind`` and ``severity`` to records of any topic.

    ``payload_kind`` is ``object`` for JSON objects, ``value`` for other valid JSON, and ``text`` otherwise.
    ``severity`` comes from the object's top-level field, and is null unless that field is a string.
    """
    payload = col("payload")
    kind = (
        when(col("is_object"), "object")
        .when(is_json(payload), "value")
        .otherwise("text")
    )
    parsed = with_json_fields(records, payload, ["severity"], typed=["severity"])
    return parsed.select(
        *records.columns,
        kind.alias("payload_kind"),
        json_string(col("severity")).alias("severity"),
    )


def flag_suspicious(
    records: DataFrame, suspicious_topics: Collection[str] = config.SUSPICIOUS_TOPICS
) -> DataFrame:
    """Add payload metadata and a ``suspicious`` flag based on each record's topic or severity."""
    has_suspicious_topic = col("topic").isin(*suspicious_topics)
    has_suspicious_severity = col("severity").isin(*config.SUSPICIOUS_SEVERITIES)
    is_suspicious = coalesce(has_suspicious_topic | has_suspicious_severity, lit(False))
    return add_payload_metadata(records).withColumn("suspicious", is_suspicious)


def get_recent_logs(records: DataFrame, size: int = config.RECENT_RECORDS) -> DataFrame:
    """Return the latest ``size`` records per topic by arrival order, with ``entry_no`` 1 for the newest."""
    newest_first = [desc(column) for column in ARRIVAL_ORDER]
    return top_per_group(records, ["topic"], newest_first, size, "entry_no")


def suspicion_rate(
    suspicious_col: str = "suspicious", total_col: str = "total"
) -> Column:
    """Return the suspicious percentage, rounded half to even to an integer, or null if the total is zero.

    Multiplying before dividing avoids floating-point error at exact .5 ties.
    """
    return bround(try_divide(col(suspicious_col) * 100, total_col)).cast("int")


def summarize_topics(flagged_records: DataFrame, topics: Collection[str]) -> DataFrame:
    """Count ``total`` and ``suspicious`` records per topic, with zeros for empty topics."""
    topic_rows = literal_table(
        flagged_records.sparkSession, [(topic,) for topic in topics], "topic string"
    )
    record_flags = flagged_records.filter(col("topic").isin(*topics)).select(
        "topic", "suspicious"
    )
    return (
        union_all([record_flags, topic_rows])
        .groupBy("topic")
        .agg(
            count("suspicious").alias("total"),
            count_if("suspicious").alias("suspicious"),
        )
    )


def _grand_total_aggregates() -> list[Column]:
    return [
        count("*").cast("int").alias("topic_count"),
        F.sum("total").alias("grand_total"),
        F.sum("suspicious").alias("grand_suspicious"),
    ]


def overall_summary(summary: DataFrame) -> DataFrame:
    """Aggregate a per-topic summary into one row with the topic count and grand totals."""
    return summary.agg(*_grand_total_aggregates())


def get_dashboard_logs(
    records: DataFrame, topics: Collection[str], size: int = config.RECENT_RECORDS
) -> DataFrame:
    """Return the given topics' recent records with a ``suspicious`` flag, without scanning every payload.

    A cutoff timestamp per topic is computed from arrival times alone. The cutoffs are pushed down
    to the scan as a predicate, which skips older data in a stored table.
    """
    arrivals = records.filter(col("topic").isin(*topics)).select("topic", "arrived_at")
    latest_arrivals = top_per_group(
        arrivals, ["topic"], [desc("arrived_at")], size, "entry_no"
    )
    is_recent = lit(False)
    for topic, cutoff_micros in (
        latest_arrivals.groupBy("topic").agg(unix_micros(F.min("arrived_at"))).collect()
    ):
        is_recent |= (col("topic") == topic) & (
            col("arrived_at") >= timestamp_micros(lit(cutoff_micros))
        )
    return flag_suspicious(get_recent_logs(records.filter(is_recent), size))


def overview_page(
    records: DataFrame,
    titles: dict[str, str] = config.DASHBOARD_TOPICS,
    size: int = config.RECENT_RECORDS,
) -> DataFrame:
    """Build the overview page: one row per topic, with the grand totals on every row."""
    title_map = create_map(*(lit(text) for entry in titles.items() for text in entry))
    row = struct(
        "topic", title_map[col("topic")].alias("display_name"), "total", "suspicious"
    )
    summary = summarize_topics(get_dashboard_logs(records, titles, size), titles)
    page = summary.agg(collect_list(row).alias("rows"), *_grand_total_aggregates())
    return page.select(inline(sort_array("rows")), *page.columns[1:])


def topic_feed(
    records: DataFrame,
    topic: str,
    topics: Collection[str] = config.DASHBOARD_TOPICS,
    size: int = config.RECENT_RECORDS,
) -> DataFrame:
    """Return a topic's recent records, newest first, with a ``suspicious`` flag and page totals on every row."""
    if topic not in topics:
        raise ValueError(
            f"unknown topic {topic!r}; the dashboard shows {', '.join(topics)}"
        )
    topic_window = Window.partitionBy("topic")
    return (
        get_dashboard_logs(records, [topic], size)
        .select(
            "entry_no",
            "record_id",
            "payload",
            "suspicious",
            count("*").over(topic_window).alias("total"),
            count_if("suspicious").over(topic_window).alias("suspicious_count"),
        )
        .withColumn("suspicion_rate", suspicion_rate("suspicious_count"))
        .orderBy("entry_no")
        .limit(size)
    )
