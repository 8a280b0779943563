"""Learn command-line templates, so that analysts review dozens of patterns instead of millions of lines.

Syntactically variable parts, such as paths and numbers, are masked first. Lines with the
same options and the same token types in between share a *shape*. Within a shape, high-cardinality
positions are also treated as variable, while low-cardinality positions stay literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    ifnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripline.operators.joins import lookup_table
from tripline.sources.folders import materialize, save_snapshot, work_folder
from tripline.sources.tables import deduplicate_events, read_table

# Applied in this order to the lower-cased line.
_MASK_RULES = (
    (r'\A\s*(?:"(?:[^"]*\\)?([^"\\]*)"|\S*\\([^\s\\]*))', "$1$2"),
    (r'\b[a-z]++://[^\s"]+', "<URL>"),
    (r'"(?:[a-z]:|\\)\\[^"]*+"|(?:\b[a-z]:|\\)\\\S*', "<PATH>"),
    (r"(?<!\S)(-enc(?:odedcommand)?\s++)\S+", "$1<BLOB>"),
    (r"(?<!\S)\S{48,}|(?<!\S)(?=\S*\d)[a-z0-9+/]{24,}+=*", "<BLOB>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "<IP>"),
    (r"\b(?:0x[0-9a-f]++|\d++)\b", "<NUM>"),
)
_MASK_PATTERN = r"<[A-Z]+>"
_OPTION_OR_MASK_PATTERN = rf"\A(?:[-/]|{_MASK_PATTERN}\z)"
_EXTENSION_PATTERN = r"\.[a-z][a-z0-9]{0,3}\z"
EMPTY_TEMPLATE = "<EMPTY>"


def _apply_masks(line: Column) -> Column:
    text = lower(ifnull(line, lit("")))
    for pattern, replacement in _MASK_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _to_wildcard(token: Column) -> Column:
    """Return the wildcard form of a token, preserving its option name or file extension."""
    return when(
        token.rlike(_OPTION_OR_MASK_PATTERN),
        regexp_replace(token, r"([=:]).+", "$1<*>"),
    ).otherwise(concat(lit("<*>"), regexp_extract(token, _EXTENSION_PATTERN, 0)))


def _with_shape(lines: DataFrame) -> DataFrame:
    """Tokenize the ``masked`` line, adding the ``tokens``, their ``wildcards`` and the ``shape`` hash."""
    return (
        lines.withColumn("tokens", regexp_extract_all("masked", lit(r"\S+"), 0))
        .withColumn("wildcards", transform("tokens", _to_wildcard))
        .withColumn("shape", xxhash64("wildcards"))
    )


def mask_command_lines(processes: DataFrame) -> DataFrame:
    """Deduplicate process events and mask the syntactically variable parts of each command line as ``masked``."""
    return deduplicate_events(
        processes,
        "computer_name",
        _apply_masks(col("process_command_line")).alias("masked"),
    )


def learn_variable_positions(lines: DataFrame, min_values: int = 8) -> DataFrame:
    """For each ``shape``, flag positions with at least ``min_values`` distinct tokens as ``variable``.

    A partly masked token such as ``wks-<NUM>`` already represents many values, so two of those suffice.
    """
    is_variable = (count("*") >= min_values) | (
        count_if(col("token").rlike(_MASK_PATTERN)) >= 2
    )
    positions = sort_array(collect_list(struct("position", "varies")))
    return (
        _with_shape(lines.select("masked").distinct())
        .select("shape", posexplode("tokens").alias("position", "token"))
        .distinct()
        .groupBy("shape", "position")
        .agg(is_variable.alias("varies"))
        .groupBy("shape")
        .agg(positions["varies"].alias("variable"))
        .filter(array_contains("variable", True))
    )


def assign_templates(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``masked`` with its ``template`` and ``template_id``. Unseen shapes stay literal."""
    template_tokens = transform(
        arrays_zip("tokens", "wildcards", "variable"),
        lambda entry: when(entry["variable"], entry["wildcards"]).otherwise(
            entry["tokens"]
        ),
    )
    template_text = array_join(coalesce(template_tokens, "tokens"), " ")
    return (
        _with_shape(lines)
        .join(lookup_table(model), "shape", "left")
        .withColumn(
            "template",
            when(size("tokens") > 0, template_text).otherwise(EMPTY_TEMPLATE),
        )
        .select(
            *lines.drop("masked").columns,
            xxhash64("template").alias("template_id"),
            "template",
        )
    )


def with_rarity(
    assignments: DataFrame, max_event_fraction: float = 0.001, max_hosts: int = 2
) -> DataFrame:
    """Add each template's event and host counts, and set ``is_rare`` if either is at or below its threshold."""
    template_stats = materialize(
        assignments.groupBy("template_id").agg(
            count("*").alias("template_events"),
            count_distinct("computer_name").alias("template_hosts"),
        )
    )
    event_fraction = (
        col("template_events") / template_stats.agg(F.sum("template_events")).scalar()
    )
    is_rare = (event_fraction <= max_event_fraction) | (
        col("template_hosts") <= max_hosts
    )
    rarity_lookup = lookup_table(template_stats.withColumn("is_rare", is_rare))
    return assignments.join(rarity_lookup, "template_id").select(
        *assignments.columns, *rarity_lookup.columns[1:]
    )


def command_line_templates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Learn command-line templates, assign one to every process launch, and flag the rare ones."""
    lines = materialize(
        mask_command_lines(read_table(spark, data_dir, "process_events"))
    )
    folder = work_folder(spark, work_dir) / "template_model"
    model = save_snapshot(folder, learn_variable_positions(lines))
    return with_rarity(materialize(assign_templates(lines, model)))
