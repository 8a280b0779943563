"""Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from tripline.llm.frames import null_to_empty


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    return translate(
        regexp_extract(null_to_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
