"""Stateful streams that store state in a table and update it per batch with DataFrame operations.

Spark's per-key state operators send all rows for a key to one task, in no particular order, and
their watermarks have millisecond precision. These processors suit jobs that need arrival order,
exact time boundaries, or a hot key distributed across many tasks.

A ``StatefulProcessor`` rewrites its full state after each batch, which suits state that is small or
in which most rows change. An ``ExpiringStateProcessor`` only appends to its state, so each write is
bounded by the batch size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripline.sources.folders import Publisher, temporary_tables
from tripline.sources.versioned import MergeTable
from tripline.streaming.context import StreamContext


class StatefulProcessor(ABC):
    """Per-batch logic for a stateful stream; ``state_schema`` defines the state table's columns."""

    state_schema: ClassVar[str]

    @abstractmethod
    def ledger(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Combine a batch and the previous state into the intermediate result passed to ``output`` and ``state``."""

    @abstractmethod
    def output(self, ledger: DataFrame) -> DataFrame:
        """Return the rows to append to the output."""

    @abstractmethod
    def state(self, ledger: DataFrame) -> DataFrame:
        """Return the state for the next batch; all other rows are evicted."""


class ExpiringStateProcessor(ABC):
    """Per-batch logic for a stream with append-only state rows that follow ``state_schema`` and expire."""

    state_schema: ClassVar[str]

    @abstractmethod
    def output(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Return the rows to append. State from earlier batches may or may not have been compacted."""

    @abstractmethod
    def condense(self, df: DataFrame) -> DataFrame:
        """Compact a batch, or any set of state rows, to the rows to retain in the state."""


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_stateful_stream(
    context: StreamContext, name: str, rows: DataFrame, processor: StatefulProcessor
) -> StreamingQuery:
    """Run a stateful processor over a stream with exactly-once semantics.

    After each batch, a state snapshot is stored alongside the checkpoint, keyed by batch ID. A
    replayed batch therefore starts from the same state, and anything it already wrote is unchanged.
    """
    append_batch = context.batch_appender(name)
    snapshots = Publisher(context.checkpoints / name / "fold")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_version = str(batch_id - 1)
        current_version = str(batch_id)
        state_paths = [(snapshots.folder / previous_version).path] if batch_id else []
        state = batch.sparkSession.read.schema(processor.state_schema).parquet(
            *state_paths
        )
        with temporary_tables(), _cached(batch), _cached(
            processor.ledger(batch, state)
        ) as ledger:
            append_batch(processor.output(ledger), batch_id)
            snapshots.table(current_version, processor.state(ledger))
        snapshots.retain({previous_version, current_version})

    return context.start(name, rows.writeStream.foreachBatch(process_batch))


def get_state_table(
    context: StreamContext, name: str, processor: ExpiringStateProcessor
) -> MergeTable:
    """Return the state table for the named stream. Expired rows are removed during compaction."""
    return MergeTable(
        context.checkpoints / name / "notes", processor.state_schema, processor.condense
    )


def start_expiring_state_stream(
    context: StreamContext,
    name: str,
    rows: DataFrame,
    processor: ExpiringStateProcessor,
) -> StreamingQuery:
    """Run an expiring-state processor over a stream with exactly-once semantics.

    A batch is committed once its state rows are merged under its batch ID.
    """
    append_batch = context.batch_appender(name)
    state_table = get_state_table(context, name, processor)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not state_table.has_applied(batch_id):
            with temporary_tables(), _cached(batch):
                append_batch(
                    processor.output(batch, state_table.read_uncombined()), batch_id
                )
                state_table.merge(processor.condense(batch), batch_id)

    return context.start(name, rows.writeStream.foreachBatch(process_batch))
