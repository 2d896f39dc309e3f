"""Test helpers for building inputs and comparing results."""

import math
import shutil
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardstar.definitions import expand_rules, sql_definition
from wardstar.sources.store import open_store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(22,2)": pa.decimal128(22, 2),
}


def arrow_table(schema, rows):
    """Build an Arrow table from tuples and a DDL schema like 'id bigint, day date'. Dates and decimals may be strings."""
    fields = [column.replace("`", "").split(" ") for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows]).cast(ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, list(rows)), schema)


def write_export(export_dir, tables):
    """Append one Parquet file per table to an export directory and return the directory path."""
    for table, rows in tables.items():
        table_dir = Path(export_dir) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table.schema, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(export_dir)


def copy_store(store, target_dir):
    shutil.copytree(
        store.location.removeprefix("file:"), target_dir, dirs_exist_ok=True
    )
    return open_store(store.spark, str(target_dir))


def run_sql(export, sql):
    """Run a DuckDB query against an export and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(export).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(expand_rules(sql))
        return result.columns, result.fetchall()


def sql_rows(export, sql):
    return run_sql(export, sql)[1]


def run_reference_sql(job, export):
    return sql_rows(export, sql_definition(job))


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df, *columns):
    return sort_rows(collect_rows(df, *columns))


def sort_rows(rows):
    """Sort rows with nulls last. Float values are left out of the sort key because their last digits may differ."""

    def sort_key(value):
        return value is None, 0 if value is None or isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: list(map(sort_key, row)))


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(ours, theirs):
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
