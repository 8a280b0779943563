"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; web pages have ``page_id``,
``url`` and ``html``. IDs may be null or duplicated, so rows are matched by content and never by ID
alone. Operators that add columns overwrite existing columns of the same name and preserve the rest.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
