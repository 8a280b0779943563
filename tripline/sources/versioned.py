"""Parquet tables with atomic commits, for clusters without a table format.

Data files are immutable. Each write adds new files and becomes visible when its commit file is
published, so an interrupted write preserves the previous state. Concurrent writers are unsupported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame

from tripline.sources.folders import Folder, Publisher

# Retain superseded files for this many commits so that in-flight reads can finish.
_RETAINED_COMMITS = 20
# Compact older files only when the newer files total at least this fraction of their size.
_COMPACTION_THRESHOLD = 0.5


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for ``name=value`` folders. Values must be plain, non-null strings."""

    name: str
    value: Column


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. Paths are relative to the table's data folder."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    pending_loads: list[str] = field(default_factory=list)
    applied_loads: list[list[int]] = field(default_factory=list)
    bookmark: Any = None

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"

    @property
    def paths(self) -> list[str]:
        return [*self.partitions.values(), *self.pending_loads]

    @property
    def entries(self) -> set[str]:
        return {path.split("/")[0] for path in self.paths}


class VersionedTable:
    """A table that supports atomic overwrites of all its data or of individual partitions."""

    def __init__(
        self, folder: Folder, schema: str, partitioning: Partitioning | None = None
    ) -> None:
        self._data = Publisher(folder / "data")
        self._log = Publisher(folder / "commits")
        self._schema = schema
        self._partitioning = partitioning
        self._recent: list[_Commit] = []

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._scan(self._latest().paths)

    def replace(self, df: DataFrame, only: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or the partitions listed in ``only``, with ``df``."""
        commit = self._latest()
        replaced = commit.partitions if only is None else only
        retained = {
            value: path
            for value, path in commit.partitions.items()
            if value not in replaced
        }
        self._commit(replace(commit, partitions=retained | self._write(df)))

    def superseded(self) -> list[str]:
        """List unreferenced paths. Those from earlier runs are left to the deployment's retention policy."""
        data = self._data.folder
        log = self._log.folder
        commit = self._latest()
        unreferenced = [
            data / name for name in data.names() if name not in commit.entries
        ]
        return [
            entry.path
            for entry in unreferenced
            + [log / name for name in log.names() if name < commit.file_name]
        ]

    def _write(self, df: DataFrame, is_arranged: bool = False) -> dict[str, str]:
        entry = f"rows-{uuid.uuid4().hex}"
        if self._partitioning is None:
            self._data.table(entry, df)
            return {"all": entry}
        name = self._partitioning.name
        df = df.withColumn(name, self._partitioning.value)
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        self._data.table(entry, df if is_arranged else df.hint("rebalance", name), name)
        return {
            part.removeprefix(f"{name}="): f"{entry}/{part}"
            for part in (self._data.folder / entry).names()
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        data = self._data.folder
        return data.spark.read.schema(self._schema).parquet(
            *((data / path).path for path in paths)
        )

    def _latest(self) -> _Commit:
        names = self._log.folder.names()
        return (
            _Commit(**json.loads(self._log.folder.read_text(names[-1])))
            if names
            else _Commit()
        )

    def _commit(self, updated: _Commit) -> None:
        commit = replace(updated, number=updated.number + 1)
        self._log.text(commit.file_name, json.dumps(asdict(commit)))
        self._recent = [*self._recent, commit][-_RETAINED_COMMITS:]
        self._log.retain({retained.file_name for retained in self._recent})
        self._data.retain(
            {entry for retained in self._recent for entry in retained.entries}
        )


class MergeTable(VersionedTable):
    """A keyed merge-on-read table that applies incremental loads as idempotent upserts.

    Each load is written separately, so write cost scales with the load rather than the table.
    ``combine`` reduces rows of the table's schema to one row per key. It runs at read time while
    loads are pending, and its result is persisted by compaction, which rewrites only the affected
    partitions. Loads that are small relative to those partitions are first merged with each
    other. Rows with the same key must belong to the same partition.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partitioning: Partitioning | None = None,
        compact_after: int = 8,
    ) -> None:
        super().__init__(folder, schema, partitioning)
        self._combine = combine
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the table as of its latest commit, with one row per key."""
        commit = self._latest()
        df = self._scan(commit.paths)
        return self._combine(df) if commit.pending_loads else df

    def replace(self, df: DataFrame, only: Collection[str] | None = None) -> None:
        """Overwrite the table or the given partitions with ``df``, replacing any previously merged rows."""
        self.compact()
        super().replace(df, only)

    def read_uncombined(self) -> DataFrame:
        """Read the rows as stored, possibly several per key. Unlike ``read``, this never shuffles."""
        return super().read()

    def has_applied(self, load_id: int) -> bool:
        """Return whether the given load has already been applied."""
        return any(
            first <= load_id <= last for first, last in self._latest().applied_loads
        )

    def merge(self, df: DataFrame, load_id: int) -> None:
        """Upsert a load into the table. This is a no-op if ``load_id`` has already been applied."""
        if not self.has_applied(load_id):
            commit = self._latest()
            self._add_load(
                df,
                replace(
                    commit, applied_loads=_add_to_ranges(commit.applied_loads, load_id)
                ),
            )

    def bookmark(self) -> Any:
        """Return the source position last committed by ``merge_up_to`` or ``place_up_to``, initially None."""
        return self._latest().bookmark

    def merge_up_to(self, df: DataFrame, bookmark: Any) -> None:
        """Atomically upsert a load and store a new bookmark, which may be any JSON value."""
        self._add_load(df, replace(self._latest(), bookmark=bookmark))

    def place_up_to(self, df: DataFrame, bookmark: Any) -> None:
        """Upsert like ``merge_up_to``, for a load with unique keys and only a few partitions per task.

        The load is written once, without a shuffle. Only rows in existing partitions remain pending.
        """
        commit = self._latest()
        written = self._write(df, is_arranged=True)
        pending = commit.pending_loads + [
            path for value, path in written.items() if value in commit.partitions
        ]
        self._commit(
            replace(
                commit,
                partitions=written | commit.partitions,
                pending_loads=pending,
                bookmark=bookmark,
            )
        )

    def compact(self) -> None:
        """Compact pending loads into the base files, leaving one stored row per key."""
        commit = self._latest()
        if commit.pending_loads:
            self._fold_in(commit, self._touched_paths(commit))

    def _add_load(self, df: DataFrame, commit: _Commit) -> None:
        self._commit(
            replace(commit, pending_loads=[*commit.pending_loads, self._write_load(df)])
        )
        if len(commit.pending_loads) + 1 >= self._compact_after:
            self._tidy(self._latest())

    def _write_load(self, df: DataFrame) -> str:
        entry = f"load-{uuid.uuid4().hex}"
        self._data.table(entry, df)
        return entry

    def _touched_paths(self, commit: _Commit) -> list[str]:
        affected_partitions = commit.partitions.keys()
        if affected_partitions and self._partitioning is not None:
            partition_values = (
                self._scan(commit.pending_loads)
                .select(self._partitioning.value)
                .distinct()
            )
            affected_partitions &= {value for (value,) in partition_values.collect()}
        return [commit.partitions[value] for value in affected_partitions]

    def _fold_in(self, commit: _Commit, affected_paths: list[str]) -> None:
        rewritten = self._write(
            self._combine(self._scan(affected_paths + commit.pending_loads))
        )
        self._commit(
            replace(commit, partitions=commit.partitions | rewritten, pending_loads=[])
        )

    def _tidy(self, commit: _Commit) -> None:
        """Run size-tiered compaction, whose cost scales with the pending loads rather than the table."""
        loads = commit.pending_loads
        affected_paths = self._touched_paths(commit)
        sizes = {
            path: (self._data.folder / path).size() for path in loads + affected_paths
        }

        def should_compact(newer: list[str], older: list[str]) -> bool:
            return sum(map(sizes.get, newer)) >= _COMPACTION_THRESHOLD * sum(
                map(sizes.get, older)
            )

        if len(loads) == 1 or should_compact(loads, affected_paths):
            self._fold_in(commit, affected_paths)
            return
        merge_start = len(loads) - 2
        while merge_start and should_compact(
            loads[merge_start:], [loads[merge_start - 1]]
        ):
            merge_start -= 1
        merged_load = self._write_load(self._combine(self._scan(loads[merge_start:])))
        self._commit(replace(commit, pending_loads=[*loads[:merge_start], merged_load]))


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add a number to a set of inclusive ``[first, last]`` ranges, which stays compact for sequential IDs."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first == merged[-1][1] + 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
