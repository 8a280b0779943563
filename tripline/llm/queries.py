"""Jobs that run each corpus operator on a data directory with production settings."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from tripline.llm.exact_dedup import mark_exact_duplicates
from tripline.llm.frames import null_to_empty
from tripline.llm.html_extraction import extract_main_text
from tripline.llm.jaccard_join import jaccard_join
from tripline.llm.license_scan import scan_licenses
from tripline.llm.mixing import mix_sources
from tripline.llm.quality import apply_quality_rules, learn_quality_rules
from tripline.llm.secret_scan import BASE_RULES, find_secrets
from tripline.llm.substring_dedup import remove_repeated_passages
from tripline.llm.tables import read_corpus
from tripline.llm.tokenization import encode_texts


def load_sql_statement(name: str) -> str:
    """Load the DuckDB reference query for a job, or part of one, from the ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics for each document and classify it using rules learned from the labels."""
    docs = _read_documents(spark, data_dir)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    ).drop("text")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_texts(_read_documents(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources into a mix the size of the corpus, sampling each document at most twice."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated passages, with a checksum of the remaining bytes."""
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences whose notices appear in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "neighbour_url",
        "n_shared_lines",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document, with a checksum of the spans found by the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_join(_read_documents(spark, data_dir)).groups
