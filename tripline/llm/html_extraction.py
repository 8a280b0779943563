"""Extract the main text of web pages by diffing each against its nearest neighbour on the same host.

Pages with similar URL paths share a template, so lines that align between them are treated as boilerplate.
Diffing alone misses boilerplate that varies between pages, such as rotating ads, and removes sentences
that two articles happen to share. Markup-based classification therefore takes precedence, and diffing
classifies the remaining lines.

Pairing and alignment operate on line hashes, and large hosts are split into ranges for sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    arrow_udf,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_digest

from tripline.llm.alignment import longest_common_subsequence
from tripline.llm.batches import chunk_by_weight, map_partitions, values_of
from tripline.llm.frames import sha256_digest, null_to_empty, store
from tripline.llm.html_lines import FURNITURE, UNDECIDED, extract_lines
from tripline.llm.salting import salted_join
from tripline.llm.urls import extract_host, extract_path
from tripline.operators.ordered import with_neighbour
from tripline.sources.folders import release

# A neighbour sharing more than this fraction of a page's text is a near-duplicate and cannot identify the template.
DUPLICATE_PAGE_THRESHOLD = 0.9

_PARSED_SCHEMA = (
    "hashes binary, sizes binary, lines array<string>, undecided array<int>"
)
_ALIGNMENT_SCHEMA = "key binary, copies bigint, neighbour_url string, n_shared_lines int, shared array<int>"


def _parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse each page into its alignment features and non-boilerplate ``lines``.

    ``hashes`` and ``sizes`` cover all lines, with size 0 for boilerplate. ``undecided`` holds indices into ``lines``.
    """
    arrow_type = pa.struct(
        {
            "hashes": pa.binary(),
            "sizes": pa.binary(),
            "lines": pa.list_(pa.string()),
            "undecided": pa.list_(pa.int32()),
        }
    )

    def parse_page(html: str) -> tuple:
        lines = extract_lines(html)
        content_lines = [line for line in lines if line.role != FURNITURE]
        return (
            b"".join([xxh3_64_digest(line.text.encode()) for line in lines]),
            np.array(
                [len(line.text) * (line.role != FURNITURE) for line in lines], np.int32
            ).tobytes(),
            [line.text for line in content_lines],
            [
                index
                for index, line in enumerate(content_lines)
                if line.role == UNDECIDED
            ],
        )

    for batch in batches:
        for pages in chunk_by_weight(values_of(batch), len):
            yield pa.array([*map(parse_page, pages)], arrow_type)


def _align_adjacent_pages(outlines: Iterator[tuple]) -> Iterator[tuple]:
    """Align each page with the adjacent page sharing the longest path prefix, skipping near-duplicates."""
    for key, n_copies, path, hashes, sizes, *neighbours in outlines:
        line_hashes = np.frombuffer(hashes, np.int64).tolist()
        sizes = np.frombuffer(sizes, np.int32)
        for neighbour in sorted(
            filter(None, neighbours),
            key=lambda page: -len(commonprefix([path, page["path"]])),
        ):
            shared_indices = np.array(
                longest_common_subsequence(
                    line_hashes, np.frombuffer(neighbour["hashes"], np.int64).tolist()
                ),
                int,
            )
            if sizes[shared_indices].sum() <= DUPLICATE_PAGE_THRESHOLD * sizes.sum():
                content_indices = (
                    np.cumsum(sizes > 0)[shared_indices[sizes[shared_indices] > 0]] - 1
                )
                yield key, n_copies, neighbour["url"], len(
                    shared_indices
                ), content_indices.tolist()
                break
        else:
            yield key, n_copies, None, 0, []


def _compute_alignments(parsed_df: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``copies``, neighbour URL, shared line count and shared indices into ``lines``."""
    # Deduplicate pages, keeping the first path, so that duplicates do not displace a page's real neighbours.
    first_page = F.min(
        struct(extract_path("url").alias("path"), "url", "page.hashes", "page.sizes")
    )
    distinct_df = parsed_df.groupBy("host", "key").agg(
        count("*").alias("copies"), first_page.alias("first")
    )
    features_df = store(distinct_df.select("host", "key", "copies", "first.*"))
    # Sampling a page is far cheaper than aligning it, so use every page to choose the range boundaries within hosts.
    add_neighbour = partial(
        with_neighbour,
        keys=["host"],
        order=["path", "key"],
        columns=["url", "hashes"],
        sample_every=1,
    )
    with_previous_df = store(add_neighbour(features_df, name="previous"))
    release(features_df)
    with_neighbours_df = add_neighbour(with_previous_df, name="next", following=True)
    neighbour_columns = (
        when(col("host") != "", col(side)).alias(side) for side in ("previous", "next")
    )
    aligned_df = store(
        map_partitions(
            with_neighbours_df.select(
                "key", "copies", "path", "hashes", "sizes", *neighbour_columns
            ),
            _align_adjacent_pages,
            _ALIGNMENT_SCHEMA,
        )
    )
    release(with_previous_df)
    return aligned_df


def _drop_lines_at(lines: Column, indices: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
    return when(
        size(indices) > 0, transform(remaining_indices, lambda index: lines[index])
    ).otherwise(lines)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``neighbour_url`` and ``n_shared_lines`` for every row.

    The text has one line per block, in document order. It is empty if ``html`` is null or contains
    only boilerplate. A page with no host or no sufficiently different neighbour is classified by
    markup alone and has a null neighbour. Ties between neighbours go to the preceding page.
    Duplicate rows each produce an output row, and extra input columns are ignored.
    """
    parse_udf = arrow_udf(_parse_pages, _PARSED_SCHEMA)
    page = parse_udf(make_valid_utf8(null_to_empty("html")))
    parsed_df = pages_df.select(
        "page_id", "url", extract_host("url").alias("host"), page.alias("page")
    )
    parsed_df = parsed_df.withColumn(
        "key",
        sha256_digest(concat(sha256_digest(col("host")), "page.hashes", "page.sizes")),
    )
    texts_df = parsed_df.select(
        "page_id",
        "url",
        "key",
        array_join("page.lines", "\n").alias("text"),
        "page.undecided",
    )
    content_lines = _drop_lines_at(col("lines"), array_intersect("undecided", "shared"))
    return (
        salted_join(
            texts_df,
            _compute_alignments(parsed_df),
            "key",
            "copies",
            ["page_id", "url"],
        )
        .withColumn("lines", split("text", "\n"))
        .select(
            "page_id",
            "url",
            array_join(content_lines, "\n").alias("text"),
            "neighbour_url",
            "n_shared_lines",
        )
    )
