"""Table definitions: schemas, constraints and storage layout.

Parquet does not enforce primary keys, string lengths or foreign keys. They are declared once here
and drive both the loads and the data quality checks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each write to a stored table goes to a folder named like a Hive-style partition of this column.
WRITE_ID = "write_id"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a SQL literal, and non-null values must be primary keys of `parent`."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: Table | None = None


def text(
    name: str, max_length: int, *, required: bool = False, unique: bool = False
) -> Field:
    return Field(
        name, "string", required=required, unique=unique, max_length=max_length
    )


def foreign_key(
    parent: Table, name: str | None = None, *, required: bool = False
) -> Field:
    """Define a foreign key to `parent`, with the type and, by default, the name of its primary key."""
    return Field(
        name or parent.id, parent.fields[0].type, required=required, parent=parent
    )


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by an integer SQL expression, which must be non-null and have low cardinality."""

    column: str
    expression: str

    @classmethod
    def by_month(cls, column: str, time_col: str) -> Partitioning:
        """Partition by the YYYYMM of a date or timestamp column, using 0 for nulls."""
        return cls(column, f"coalesce(year({time_col}) * 100 + month({time_col}), 0)")

    @classmethod
    def by_period(cls, column: str, time_col: str, days: int) -> Partitioning:
        """Partition into consecutively numbered periods of `days` days."""
        return cls(column, f"floor(unix_date(date({time_col})) / {days})")

    def value(self) -> Column:
        return F.expr(self.expression).cast("int").alias(self.column)


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition. The first `key_width` columns form the primary key."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    key_width: int = 1
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @classmethod
    def like(cls, df: DataFrame, name: str) -> Table:
        """Define a table with the DataFrame's schema and no constraints."""
        fields = tuple(Field(column, data_type) for column, data_type in df.dtypes)
        return cls(name, f"The result of {name}.", fields, key_width=0)

    @classmethod
    def from_layout(cls, name: str, layout: Mapping[str, Any]) -> Table:
        """Rebuild a definition from a stored `layout`. It supports reads and rewrites but has no constraints."""
        fields = tuple(
            Field(column, data_type) for column, data_type in layout["columns"].items()
        )
        partitioning = layout["partitioning"] and Partitioning(**layout["partitioning"])
        return cls(
            name, layout["comment"], fields, 0, partitioning, tuple(layout["sorted_by"])
        )

    @property
    def layout(self) -> dict[str, Any]:
        return {
            "comment": self.comment,
            "columns": {f.name: f.type for f in self.fields},
            "partitioning": self.partitioning and asdict(self.partitioning),
            "sorted_by": list(self.sorted_by),
        }

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def id(self) -> str:
        """The name of the first column."""
        return self.fields[0].name

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [f.name for f in self.fields if f.required or f.name in self.key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [f for f in self.fields if f.parent]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{f.name}` {f.type}" for f in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame to the table's schema, matching columns by name.

        Missing columns are filled with their default, or null. Explicit nulls are preserved, and
        extra columns are dropped.
        """
        input_cols = set(df.columns)
        required_cols = [
            name for name in self.required if self.field(name).default is None
        ]
        if missing_cols := [name for name in required_cols if name not in input_cols]:
            raise ValueError(f"{self.name} needs a value for {', '.join(missing_cols)}")
        exprs = {
            f: f"`{f.name}`" if f.name in input_cols else f.default or "NULL"
            for f in self.fields
        }
        return df.selectExpr(
            *(f"CAST({expr} AS {f.type}) AS `{f.name}`" for f, expr in exprs.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_exprs = [f"CAST(NULL AS {f.type}) AS `{f.name}`" for f in self.fields]
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def set_aside(self, name: str, comment: str) -> Table:
        """Define a table for this table's unusable rows: the same columns without constraints, plus `reason`."""
        fields = (
            *(Field(f.name, f.type) for f in self.fields),
            Field("reason", "string", required=True),
        )
        return Table(name, comment, fields, key_width=0)

    @property
    def quarantine(self) -> Table:
        return self.set_aside(
            f"quarantine_{self.name}",
            f"Rows of {self.name} that a load refused, and why.",
        )


class TableSource(Protocol):
    """Interface for reading tables from a file export, a snapshot, a catalog or DataFrames."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...
