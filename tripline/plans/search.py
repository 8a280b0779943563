"""Term and phrase search over all messages, backed by a persisted positional index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count_distinct,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    unix_micros,
)

from tripline.functions.payloads import with_leaf_texts
from tripline.operators.joins import lookup_table
from tripline.operators.ordered import with_running_totals
from tripline.sources.folders import (
    Folder,
    Publisher,
    latest_version,
    materialize,
    next_version,
    work_folder,
)
from tripline.sources.tables import literal_table, read_table

# Default search queries. Each query lists phrases that must all occur in a record.
SEARCHES = (
    ("lsass.exe",),
    ("powershell", "-enc"),
    ("GATE-0", "4625"),
    ("SÃO QUIREL",),
    ("queue full",),
    ("svc_deploy",),
)


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode the ``text`` column into one row per lowercased ``term``, with its ``position``."""
    return df.select(
        "*", posexplode(_tokenize("text")).alias("position", "term")
    ).withColumn("term", lower("term"))


class LogIndex:
    """A positional inverted index. Postings and records are published together as one version."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def build(self, records: DataFrame) -> None:
        """Index topic records without a shuffle. Each postings file is sorted by term to enable data skipping."""
        texts = with_leaf_texts(records, col("payload")).selectExpr(
            "record_id", "posexplode(texts) AS (text_no, text)"
        )
        postings = (
            _explode_terms(texts).drop("text").sortWithinPartitions("term", "record_id")
        )

        def write_index(path: str) -> None:
            postings.write.parquet(f"{path}/postings")
            records.select("record_id", "topic", "arrived_at", "payload").write.parquet(
                f"{path}/records"
            )

        Publisher(self._folder).entry(next_version(self._folder), write_index)

    def search(self, searches: Sequence[Sequence[str]]) -> DataFrame:
        """Return records matching all phrases of a query, ranked newest first (``hit_no``) per ``search_no``.

        A phrase matches when its terms are consecutive within one text value. A phrase with no terms never matches.
        """
        spark = self._folder.spark
        version = latest_version(self._folder)
        postings, records = (
            spark.read.parquet((version / name).path)
            for name in ("postings", "records")
        )
        phrases = [
            (search_no, len(set(query)), text)
            for search_no, query in enumerate(searches, 1)
            for text in set(query)
        ]
        query_terms = _explode_terms(
            literal_table(spark, phrases, "search_no int, n_phrases int, text string")
        )
        terms = [term for (term,) in query_terms.select("term").collect()]
        hits = (
            postings.filter(col("term").isin(terms))
            .join(
                broadcast(query_terms.withColumnRenamed("position", "offset")), "term"
            )
            .groupBy(
                "search_no",
                "n_phrases",
                "record_id",
                "text",
                "text_no",
                col("position") - col("offset"),
            )
            .count()
            .filter(col("count") == size(_tokenize("text")))
            .groupBy("search_no", "n_phrases", "record_id")
            .agg(count_distinct("text").alias("n_found"))
            .filter("n_found = n_phrases")
        )
        matched = materialize(
            records.join(
                lookup_table(hits.select("search_no", "record_id")), "record_id"
            )
        )
        with_sort_keys = matched.withColumns(
            {"age": -unix_micros("arrived_at"), "tie": bitwise_not("record_id")}
        )
        return with_running_totals(
            with_sort_keys, ["search_no"], ["age", "tie"], hit_no=(F.sum, lit(1))
        ).select("search_no", "record_id", "hit_no", "topic", "arrived_at", "payload")


def log_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    searches: Sequence[Sequence[str]] = SEARCHES,
) -> DataFrame:
    """Index all log and alert messages, then run term and phrase queries against the index."""
    index = LogIndex(work_folder(spark, work_dir) / "log_index")
    index.build(read_table(spark, data_dir, "topic_records"))
    return index.search(searches)
