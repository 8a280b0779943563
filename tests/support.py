"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tripline.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2026, 3, 30, 8, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``, which falls on an hour boundary."""
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds):
    """Format ``at(seconds)`` as producers do: ISO 8601 without a time zone."""
    return at(seconds).replace(tzinfo=None).isoformat()


def arrow_table(table_name, rows):
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet. Tables not passed in are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            table_path(folder, table_name),
        )
    return str(folder)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def events(spark, table_name, *rows):
    """Build an archive DataFrame. By default, IDs start at 1, ``arrived_at`` is ``START`` and other columns are null."""
    rows_with_defaults = [
        {"event_id": event_id, "arrived_at": START} | row
        for event_id, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(arrow_table(table_name, rows_with_defaults))


def make_record(record_id, topic, payload, arrival_seconds=0):
    """Build a topic record, serializing dict payloads as JSON."""
    return {
        "record_id": record_id,
        "topic": topic,
        "partition_no": 0,
        "offset_no": record_id,
        "arrived_at": at(arrival_seconds),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def records(spark, topic, payloads):
    """Build a DataFrame of records for one topic, with IDs from 0 and arrival times one second apart."""
    rows = [make_record(i, topic, payload, i) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(arrow_table("topic_records", rows))


def append_topic_records(data_dir, rows):
    """Append a Parquet file to the ``topic_records`` table to simulate newly arrived records."""
    table_dir = Path(table_path(data_dir, "topic_records"))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table("topic_records", rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"{len([*table_dir.iterdir()])}.parquet"
    )


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def collect_column(df, column):
    return [value for (value,) in collect_tuples(df, column)]


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        return conn.sql(query).to_arrow_table()


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(df, expected):
    """Assert that a DataFrame and an Arrow table have the same columns and rows, including duplicates."""
    assert df.columns == expected.column_names
    actual_rows = collect_tuples(df)
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def total_shuffle_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()
