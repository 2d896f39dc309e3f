"""Readers for job input. Every job accepts either a path or one of these readers."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardstar.sources.files import Folder
from wardstar.sources.store import open_store
from wardstar.sources.table import Table, TableSource

Source = str | os.PathLike | TableSource

# Fail on malformed records instead of parsing them as rows of nulls. Descriptions contain quotes
# and line breaks, so a CSV record may span multiple lines.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
    },
}


@dataclass(frozen=True)
class Export:
    """Reads each table from a file or subfolder named `<table>.<format>`, using its declared schema."""

    spark: SparkSession
    folder: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def read(self, table: Table) -> DataFrame:
        path = f"{self.folder}/{table.name}.{self.format}"
        return self.spark.read.load(
            path, self.format, table.schema, **self._options(table)
        )

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's files as they arrive, with at most `files_per_batch` per micro-batch."""
        if not Folder(self.spark, self.folder).names(""):
            raise FileNotFoundError(f"There is no export at {self.folder}")
        # A glob pattern lets the path be a single file or a folder, even one that does not exist yet.
        path = f"{self.folder}/{{{table.name}.{self.format}}}"
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.load(
            path, self.format, table.schema, **self._options(table), **rate_limit
        )

    def _options(self, table: Table) -> dict[str, str]:
        """Return reader options. Tables without string columns need no `multiLine`, so their files stay splittable."""
        has_text = any(field.type == "string" for field in table.fields)
        return {
            name: value
            for name, value in FORMAT_OPTIONS[self.format].items()
            if has_text or name != "multiLine"
        }


@dataclass(frozen=True)
class CatalogSource:
    """Reads tables from one namespace of a Spark catalog."""

    spark: SparkSession
    name: str

    def read(self, table: Table) -> DataFrame:
        return table.conform(
            self.spark.table(f"{self.name}.{table.name}").select(*table.columns)
        )


@dataclass(frozen=True)
class DataFrameSource:
    """Reads from caller-supplied DataFrames keyed by table name. Other tables come from `fallback`."""

    spark: SparkSession
    frames: Mapping[str, DataFrame]
    fallback: TableSource | None = None

    def read(self, table: Table) -> DataFrame:
        if self.fallback and table.name not in self.frames:
            return self.fallback.read(table)
        return table.conform(self.frames[table.name])


def open_source(spark: SparkSession, source: Source) -> TableSource:
    """Resolve a path to the latest snapshot if it is a store, and to a Parquet export otherwise."""
    if not isinstance(source, (str, os.PathLike)):
        return source
    store = open_store(spark, os.fspath(source))
    return store if store.version else Export(spark, os.fspath(source))


def open_file_source(spark: SparkSession, source: str | os.PathLike | Export) -> Export:
    """Resolve a path to a `Export`, the only source that supports streaming reads."""
    return source if isinstance(source, Export) else Export(spark, os.fspath(source))
