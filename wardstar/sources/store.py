"""A versioned store of Parquet tables with atomic multi-table commits.

    <location>/<table>/write_id=<id>/[<partition>=<value>/]part-*.parquet
    <location>/_versions/0000000007.json

Every write goes to a new folder, and nothing is overwritten. Each version's manifest lists the
folders that make up each table, so publishing only creates one small file, and orphaned output from
a failed run is never read. Writers use optimistic concurrency: if two drafts share a base version,
the second to publish fails, and `publish_with_retry` reapplies its change on top of the first.
"""

from __future__ import annotations

import copy
import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wardstar.operators.bitmaps import INTEGER_TYPES
from wardstar.operators.relational import IdSet
from wardstar.sources.catalog import refresh_namespaces
from wardstar.sources.files import (
    ZSTD_OPTIONS,
    Folder,
    create_scratch_folder,
    scratch_scope,
)
from wardstar.sources.table import WRITE_ID, Table

# Maximum number of changed keys that a merge broadcasts, unless they fit in bitmaps.
MAX_BROADCAST_KEYS = 1_000_000

MAX_PUBLISH_ATTEMPTS = 10

_VERSIONS_DIR = "_versions"
_UNFINISHED_DIR = "_unfinished"


@dataclass
class Snapshot:
    """The store's tables at one version. Version 0 is the empty store."""

    spark: SparkSession
    root: Folder
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    layouts: dict[str, dict[str, Any]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def location(self) -> str:
        return self.root.uri()

    @property
    def tables(self) -> dict[str, Table]:
        """All tables keyed by name, for callers that do not have the table definitions."""
        return {
            name: Table.from_layout(name, layout)
            for name, layout in self.layouts.items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, pruning to `partitions` if they are given and the table is partitioned."""
        if not self.has(table):
            raise LookupError(
                f"{self.location} has no table {table.name} in version {self.version}"
            )
        full_scan = partitions is None or not self.layouts[table.name]["partitioning"]
        paths = [
            self.root.uri(table.name, folder)
            for folder in self.folders[table.name]
            if full_scan or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def partitions(self, table: Table) -> Counter[int]:
        """Return the number of folders in each of the table's partitions."""
        return Counter(
            _parse_partition_value(folder) for folder in self.folders[table.name]
        )

    def unused_folders(self) -> list[str]:
        """List the folders from older versions and unfinished runs that this version does not reference.

        Deletion is left to the operator, who knows when readers and writers no longer need them.
        """
        return [
            self.root.uri(table, folder)
            for table, folder in self._unused(keep_versions=1)
        ]

    def remove_own_unused_folders(self, keep_versions: int) -> Counter[str]:
        """Delete this process's folders that no retained version references. Returns the bytes freed per table.

        Folders written for a later version are skipped, because a running job may still publish them.
        """
        bytes_freed = Counter()
        for table, folder in self._unused(keep_versions):
            if int(re.match(rf"{WRITE_ID}=v(\d+)", folder)[1]) <= self.version:
                bytes_freed[table] += self.root.remove_own(table, folder)
        return bytes_freed

    def edit(self) -> Draft:
        """Return a draft based on this version's tables and properties."""
        return Draft(self.spark, self.root, self.version, **self._content())

    def start_over(self, run_id: str | None = None) -> Draft:
        """Return a draft for a full overwrite, empty except for any progress saved under `run_id`."""
        checkpoint = (
            _read_latest_record(self.root, _progress_folder(self.version, run_id))[1]
            if run_id
            else {}
        )
        return Draft(self.spark, self.root, self.version, **checkpoint)

    def _content(self) -> dict[str, Any]:
        return copy.deepcopy(
            {
                "folders": self.folders,
                "layouts": self.layouts,
                "properties": self.properties,
            }
        )

    def _unused(self, keep_versions: int) -> Iterator[tuple[str, str]]:
        prior_versions = range(max(self.version - keep_versions + 1, 1), self.version)
        retained = [
            self.folders,
            *(
                _read_record(self.root, _VERSIONS_DIR, v)["folders"]
                for v in prior_versions
            ),
        ]
        for table in (name for name in self.root.names("") if not name.startswith("_")):
            in_use = {
                folder for folders in retained for folder in folders.get(table, ())
            }
            partly_in_use = {folder.partition("/")[0] for folder in in_use} - in_use
            for write_dir in (
                name
                for name in self.root.names(table)
                if name.startswith(f"{WRITE_ID}=v")
            ):
                folders = (
                    self._partition_folders(table, write_dir)
                    if write_dir in partly_in_use
                    else [write_dir]
                )
                yield from (
                    (table, folder) for folder in folders if folder not in in_use
                )

    def _partition_folders(self, table: str, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self.root.names(f"{table}/{write_dir}")
            if "=" in name
        ]


class Draft(Snapshot):
    """Uncommitted changes, not yet visible to readers. Different tables may be written from different threads."""

    def create(self, *tables: Table) -> Draft:
        """Create an empty table for each of `tables` that does not exist yet."""
        return self.clear(*(table for table in tables if not self.has(table)))

    def clear(self, *tables: Table) -> Draft:
        """Truncate the tables."""
        for table in tables:
            self._assign(table, [])
        return self

    def replace(self, table: Table, rows: DataFrame) -> Draft:
        return self._assign(table, self._write(table, _prepare_for_write(table, rows)))

    def append(self, table: Table, rows: DataFrame) -> Draft:
        return self._assign(
            table,
            self.folders.get(table.name, [])
            + self._write(table, _prepare_for_write(table, rows)),
        )

    def merge(
        self, table: Table, changes_df: DataFrame, *, delete_when: str | None = None
    ) -> Draft:
        """Upsert full rows into a partitioned table by primary key, rewriting only the affected partitions.

        A change whose `delete_when` column is true deletes its row instead. A change must not move a
        row to another partition, and `changes_df` is evaluated several times.
        """
        upserts_df = changes_df.where(~col(delete_when)) if delete_when else changes_df
        return self.replace_rows_of(table, changes_df, table.key, upserts_df)

    def replace_rows_of(
        self,
        table: Table,
        affected_df: DataFrame,
        key_cols: Sequence[str],
        rows: DataFrame,
    ) -> Draft:
        """Delete all rows that match `affected_df` on `key_cols`, such as an encounter ID, and insert `rows`.

        `affected_df` must include the columns that the table is partitioned by. Only its partitions are rewritten.
        """
        partition_counts = dict(
            affected_df.groupBy(table.partitioning.value()).count().collect()
        )
        existing_df = self.read(table, partition_counts)
        keys_df = affected_df.select(*key_cols)
        rows = table.conform(rows)
        if sum(partition_counts.values()) <= MAX_BROADCAST_KEYS:
            # Broadcast the keys so that unchanged rows are copied to the new files without a shuffle.
            rows = _prepare_for_write(table, rows).unionByName(
                existing_df.join(broadcast(keys_df), list(key_cols), "left_anti")
            )
        elif id_set := _try_build_id_set(keys_df):
            rows = _prepare_for_write(table, rows).unionByName(
                id_set.not_matching(existing_df)
            )
        else:
            rows = _prepare_for_write(
                table,
                rows.unionByName(
                    existing_df.join(keys_df, list(key_cols), "left_anti")
                ),
            )
        return self._replace_partitions(table, partition_counts, rows)

    def compact(self, table: Table) -> Draft:
        """Compact data that appends have fragmented across several folders, without changing any rows."""
        if table.partitioning:
            fragmented = {
                partition
                for partition, folder_count in self.partitions(table).items()
                if folder_count > 1
            }
            return self._replace_partitions(
                table,
                fragmented,
                _prepare_for_write(table, self.read(table, fragmented)),
            )
        if len(self.folders[table.name]) > 1:
            return self.replace(table, self.read(table).hint("rebalance"))
        return self

    def save_progress(self, run_id: str) -> None:
        """Checkpoint the draft, so that `start_over` with the same run ID resumes from here."""
        folder = _progress_folder(self.version, run_id)
        self._record(folder, _read_latest_record(self.root, folder)[0] + 1)

    def publish(self) -> Snapshot:
        """Commit all changes atomically, then refresh the store's catalog namespaces, if any."""
        self._record(_VERSIONS_DIR, self.version + 1)
        snapshot = Snapshot(self.spark, self.root, self.version + 1, **self._content())
        refresh_namespaces(snapshot)
        return snapshot

    def _replace_partitions(
        self, table: Table, partitions: Collection[int], rows: DataFrame
    ) -> Draft:
        unchanged = [
            folder
            for folder in self.folders[table.name]
            if _parse_partition_value(folder) not in partitions
        ]
        return (
            self._assign(table, unchanged + self._write(table, rows))
            if partitions
            else self
        )

    def _assign(self, table: Table, folders: list[str]) -> Draft:
        self.folders[table.name], self.layouts[table.name] = folders, table.layout
        return self

    def _record(self, folder: str, sequence_number: int) -> None:
        self.root.create_text(
            f"{folder}/{sequence_number:010d}.json",
            json.dumps(self._content(), indent=1),
        )

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        write_dir = self.root.new_subfolder(
            table.name, f"{WRITE_ID}=v{self.version + 1}-"
        )
        path = self.root.uri(table.name, write_dir)
        if not table.partitioning:
            rows.write.parquet(path, mode="append", **ZSTD_OPTIONS)
            return [write_dir]
        partition_col = table.partitioning.column
        rows = rows.select("*", table.partitioning.value()).sortWithinPartitions(
            partition_col, *table.sorted_by
        )
        rows.write.parquet(
            path, mode="append", partitionBy=partition_col, **ZSTD_OPTIONS
        )
        return self._partition_folders(table.name, write_dir)


def open_store(spark: SparkSession, location: str | None = None) -> Snapshot:
    """Return the latest published snapshot at `location`, or a new store in scratch space if none is given."""
    root = Folder(spark, location or create_scratch_folder(spark, "store"))
    version, manifest = _read_latest_record(root, _VERSIONS_DIR)
    return Snapshot(spark, root, version, **manifest)


def publish_with_retry(
    store: Snapshot, build_draft: Callable[[Snapshot], Draft | None]
) -> Snapshot:
    """Call `build_draft` on the latest snapshot and publish the result, if any. Retries on write conflicts."""

    @scratch_scope()
    def try_publish() -> Snapshot:
        latest = open_store(store.spark, store.location)
        draft = build_draft(latest)
        return draft.publish() if draft else latest

    for _ in range(MAX_PUBLISH_ATTEMPTS - 1):
        with suppress(FileExistsError):
            return try_publish()
    return try_publish()


def partitions_of(table: Table, rows: DataFrame) -> set[int]:
    """Return the distinct partition values of `rows` under the table's partitioning."""
    return {
        value
        for (value,) in rows.select(table.partitioning.value()).distinct().collect()
    }


def _try_build_id_set(keys_df: DataFrame) -> IdSet | None:
    """Return the keys as an `IdSet` if they are one integer column and dense enough to fit in each task's memory."""
    (key_col, data_type), *other_cols = keys_df.dtypes
    if other_cols or data_type not in INTEGER_TYPES:
        return None
    id_set = IdSet.of(keys_df, key_col)
    return id_set if id_set.compact else None


def _prepare_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Conform rows to the table's schema and, if it is partitioned, rebalance them for evenly sized files."""
    rows = table.conform(rows)
    if not table.partitioning:
        return rows
    partition_col = table.partitioning.column
    return (
        rows.select("*", table.partitioning.value())
        .hint("rebalance", partition_col)
        .drop(partition_col)
    )


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _progress_folder(version: int, run_id: str) -> str:
    return f"{_UNFINISHED_DIR}/v{version + 1}-{run_id}"


def _read_latest_record(root: Folder, folder: str) -> tuple[int, dict[str, Any]]:
    file_names = [name for name in root.names(folder) if name.endswith(".json")]
    if not file_names:
        return 0, {}
    sequence_number = int(file_names[-1].removesuffix(".json"))
    return sequence_number, _read_record(root, folder, sequence_number)


def _read_record(root: Folder, folder: str, sequence_number: int) -> dict[str, Any]:
    return json.loads(root.read_text(f"{folder}/{sequence_number:010d}.json"))
