"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.llm.exact_dedup import drop_exact_duplicates
from tripline.llm.frames import pack_row, store, unpack_row
from tripline.llm.jaccard_join import jaccard_join
from tripline.llm.mixing import mix_sources
from tripline.llm.quality import drop_low_quality, learn_quality_rules
from tripline.llm.tables import read_corpus
from tripline.llm.tokenization import encode_texts
from tripline.sources.folders import release, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base thresholds or the rules learned from the labels in ``data_dir``."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return jaccard_join(docs).kept


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by repeating rows."""
    return unpack_row(
        mix_sources(
            pack_row(
                docs, **{name: docs[name] for name in ("doc_id", "text", "source")}
            )
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    return encode_texts(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each output to Parquet and reading it back."""
    docs = read_corpus(spark, data_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with temporary_tables() as retain:
            docs = retain(store(stage(spark, docs, data_dir)))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
