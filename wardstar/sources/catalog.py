"""Register stored tables in a Spark catalog for SQL users and tools.

A catalog updates one object at a time, but readers must never see a mix of two versions. Each table state
therefore gets its own external table, called an *entry*, and readers query a view named after the table.
During a switch, that view selects whichever of the old and new entries is listed in the single-row
`current_version` view. Altering `current_version` switches all tables atomically, and a failure at any
step leaves one consistent version visible.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Sequence
from functools import partial
from threading import Lock
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from wardstar.session import run_concurrently
from wardstar.sources.table import WRITE_ID, Table

if TYPE_CHECKING:
    from wardstar.sources.store import Snapshot

CURRENT_VERSION = "current_version"

_REGISTRATIONS_DIR = "_listings"
_switch_lock = Lock()


def default_namespace(store: Snapshot) -> str:
    return f"wardstar_{_short_hash(store.location)}"


def enable_catalog_sync(
    store: Snapshot, tables: Iterable[Table], namespace: str, *, analyze: bool = True
) -> None:
    """Configure the store to sync `tables` to `namespace` each time it publishes a new version.

    With `analyze`, each version scans its changed tables to compute row counts and statistics for join key
    and amount columns. Otherwise only table sizes are recorded, which suits frequent small updates.
    """

    def build_table_config(table: Table) -> dict:
        columns = [
            f.name
            for f in table.fields
            if f.name == table.id or f.parent or f.type.startswith("decimal")
        ]
        return {"layout": table.layout, "analyzed_columns": columns if analyze else []}

    registration = {
        "namespace": namespace,
        "tables": {table.name: build_table_config(table) for table in tables},
    }
    if registration != _listings(store).get(namespace):
        store.root.create_text(
            f"{_REGISTRATIONS_DIR}/{len(store.root.names(_REGISTRATIONS_DIR)):06d}.json",
            json.dumps(registration),
        )


def register_tables(
    snapshot: Snapshot,
    tables: Iterable[Table],
    namespace: str | None = None,
    *,
    analyze: bool = True,
) -> str:
    """Register a published version's tables, with comments, in a namespace and sync all later versions. Idempotent.

    Returns the namespace, which defaults to a name derived from the store location.
    """
    namespace = namespace or default_namespace(snapshot)
    enable_catalog_sync(snapshot, tables, namespace, analyze=analyze)
    refresh_namespaces(snapshot)
    return namespace


def refresh_namespaces(snapshot: Snapshot) -> None:
    """Switch the store's registered namespaces to this snapshot's version."""
    for namespace, registration in _listings(snapshot).items():
        analyzed_columns_by_table = {
            Table.from_layout(
                name, snapshot.layouts.get(name, table_config["layout"])
            ): table_config["analyzed_columns"]
            for name, table_config in registration["tables"].items()
        }
        with _switch_lock:
            _switch_namespace(snapshot, namespace, analyzed_columns_by_table)


def get_catalog_statistics(
    spark: SparkSession, namespace: str, table: Table, column: str
) -> dict[str, str | None]:
    """Return a registered table's catalog statistics: `rows`, plus the column's `min`, `max`, `num_nulls`, etc."""
    entry = _quote_identifier(namespace, _current_entries(spark, namespace)[table.name])
    table_stats = (
        spark.sql(f"DESCRIBE EXTENDED {entry}")
        .where("col_name = 'Statistics'")
        .first()
        .data_type
    )
    column_stats = spark.sql(
        f"DESCRIBE EXTENDED {entry} {_quote_identifier(column)}"
    ).collect()
    row_count_match = re.search(r"(\d+) rows", table_stats)
    return {
        "rows": row_count_match and row_count_match[1],
        **{name: None if value == "NULL" else value for name, value in column_stats},
    }


def _current_entries(spark: SparkSession, namespace: str) -> dict[str, str]:
    entries = spark.table(_quote_identifier(namespace, CURRENT_VERSION)).first().entries
    return {entry.rpartition("__")[0]: entry for entry in entries}


def _listings(store: Snapshot) -> dict[str, dict]:
    filenames = [
        name for name in store.root.names(_REGISTRATIONS_DIR) if name.endswith(".json")
    ]
    registrations = (
        json.loads(store.root.read_text(f"{_REGISTRATIONS_DIR}/{name}"))
        for name in filenames
    )
    return {registration["namespace"]: registration for registration in registrations}


def _switch_namespace(
    snapshot: Snapshot, namespace: str, statistics: dict[Table, list[str]]
) -> None:
    spark = snapshot.spark
    version_view = _quote_identifier(namespace, CURRENT_VERSION)
    # Dropping a namespace deletes its location, so point it at a dedicated empty directory.
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(snapshot.root.uri('_namespace'))}"
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {version_view} AS {_version_pointer_sql(0, [])}"
    )
    old_entries = _current_entries(spark, namespace)
    new_entries = {
        table: _entry_name(snapshot, table, columns)
        for table, columns in statistics.items()
    }
    changed_tables = [
        table
        for table in new_entries
        if new_entries[table] != old_entries.get(table.name)
    ]

    def build_entry_query(table: Table, entry: str) -> str:
        columns = [
            *table.columns,
            *([table.partitioning.column] if table.partitioning else []),
        ]
        is_current = f"array_contains((SELECT entries FROM {version_view}), {_quote_literal(entry)})"
        return f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {_quote_identifier(namespace, entry)} WHERE {is_current}"

    def update_table_view(table: Table, *entries: str | None) -> None:
        query = " UNION ALL ".join(
            build_entry_query(table, entry) for entry in entries if entry
        )
        _set_view(spark, _quote_identifier(namespace, table.name), query, table.comment)

    run_concurrently(
        spark,
        [
            partial(
                _add_entry,
                snapshot,
                t,
                _quote_identifier(namespace, new_entries[t]),
                statistics[t],
            )
            for t in changed_tables
        ],
    )
    for table in changed_tables:
        update_table_view(table, old_entries.get(table.name), new_entries[table])
    spark.sql(
        f"ALTER VIEW {version_view} AS {_version_pointer_sql(snapshot.version, new_entries.values())}"
    )
    for table in (table for table in changed_tables if table.name in old_entries):
        update_table_view(table, new_entries[table])
        spark.sql(f"DROP TABLE {_quote_identifier(namespace, old_entries[table.name])}")


def _entry_name(
    snapshot: Snapshot, table: Table, analyzed_columns: Sequence[str]
) -> str:
    state = [
        snapshot.location,
        snapshot.folders.get(table.name),
        table.layout,
        analyzed_columns,
    ]
    return f"{table.name}__{_short_hash(json.dumps(state))}"


def _add_entry(
    snapshot: Snapshot, table: Table, entry: str, analyzed_columns: Sequence[str]
) -> None:
    """Create or complete an entry's external table. Partitioning by write ID exposes only this version's folders."""
    spark = snapshot.spark
    partition_columns = [
        f"{WRITE_ID} string",
        *([f"{table.partitioning.column} int"] if table.partitioning else []),
    ]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {entry} ({table.schema}) USING parquet PARTITIONED BY ({', '.join(partition_columns)}) "
        f"LOCATION {_quote_literal(snapshot.root.uri(table.name))} COMMENT {_quote_literal(table.comment)}"
    )
    if folders := snapshot.folders.get(table.name):
        spark.sql(
            f"ALTER TABLE {entry} ADD IF NOT EXISTS {' '.join(map(_partition_clause, folders))}"
        )
    analyze_clause = (
        f"FOR COLUMNS {', '.join(dict.fromkeys(analyzed_columns))}"
        if analyzed_columns
        else "NOSCAN"
    )
    spark.sql(f"ANALYZE TABLE {entry} COMPUTE STATISTICS {analyze_clause}")


def _set_view(spark: SparkSession, view: str, query: str, comment: str) -> None:
    """Create or alter a view. Replacing an existing view instead would leave it briefly missing."""
    exists = spark.catalog.tableExists(view)
    spark.sql(
        f"ALTER VIEW {view} AS {query}"
        if exists
        else f"CREATE VIEW {view} COMMENT {_quote_literal(comment)} AS {query}"
    )


def _version_pointer_sql(version: int, entries: Iterable[str]) -> str:
    return f"SELECT {version} AS version, CAST(array({', '.join(map(_quote_literal, entries))}) AS array<string>) AS entries"


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=") for segment in folder.split("/"))
    return "PARTITION ({})".format(
        ", ".join(
            f"{column} = {_quote_literal(value)}" for column, value in partition_spec
        )
    )


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _quote_identifier(*dotted: str) -> str:
    return ".".join(
        "`{}`".format(part.replace("`", "``"))
        for name in dotted
        for part in name.split(".")
    )


def _quote_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
