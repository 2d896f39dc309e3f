"""Options that control the scope of a load and its handling of invalid rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from wardstar.sources.hospital import BILLING, ENCOUNTERS
from wardstar.sources.store import Draft, Snapshot
from wardstar.sources.table import Table
from wardstar.warehouse.schema import (
    BRIDGES,
    CHILD_TABLES,
    DIM_DATE,
    ENCOUNTER_DIMENSIONS,
    FACT_ENCOUNTERS,
    Bridge,
    Dimension,
)

# Jobs never read the system clock, so reruns are deterministic. The `load` command passes the current date.
DEFAULT_LOAD_DATE = date(2026, 2, 28)


@dataclass(frozen=True)
class LoadOptions:
    """Load settings, persisted with the warehouse so that incremental loads and corrections follow the same rules.

    load_date: the as-of date for computing ages.
    measures: the child tables aggregated into the fact table. Measures from the other child tables stay 0.
    bridges: the bridge tables to populate, each with its code dimension.
    cutoff: encounters and billing rows dated on or after this date are deferred to later incremental loads.
    keep_unknown: map missing keys to an Unknown member instead of rejecting the encounter.
    limit_totals: fail if an encounter's total exceeds the maximum amount allowed for a single claim.
    quarantine_overflow: load a new encounter with such a total without its claims, and quarantine the claims.
    """

    load_date: date = DEFAULT_LOAD_DATE
    measures: tuple[Table, ...] = CHILD_TABLES
    bridges: tuple[Bridge, ...] = BRIDGES
    cutoff: date | None = None
    keep_unknown: bool = False
    limit_totals: bool = False
    quarantine_overflow: bool = False

    @property
    def dimensions(self) -> list[Dimension]:
        return [*ENCOUNTER_DIMENSIONS, *(bridge.dimension for bridge in self.bridges)]

    @property
    def child_tables(self) -> list[Table]:
        link_tables = [bridge.links for bridge in self.bridges]
        return [
            table
            for table in CHILD_TABLES
            if table in self.measures or table in link_tables
        ]

    @property
    def activity_tables(self) -> list[Table]:
        """The source tables that hold events rather than dimension members."""
        return [ENCOUNTERS, *self.child_tables]

    @property
    def star_tables(self) -> list[Table]:
        dimension_tables = [dimension.table for dimension in self.dimensions]
        return [
            DIM_DATE,
            *dimension_tables,
            FACT_ENCOUNTERS,
            *(bridge.table for bridge in self.bridges),
        ]

    def record_in(self, draft: Draft) -> Draft:
        draft.properties["options"] = {
            "load_date": self.load_date.isoformat(),
            "measures": [table.name for table in self.measures],
            "bridges": [bridge.table.name for bridge in self.bridges],
            "cutoff": self.cutoff and self.cutoff.isoformat(),
            "keep_unknown": self.keep_unknown,
            "limit_totals": self.limit_totals,
            "quarantine_overflow": self.quarantine_overflow,
        }
        return draft

    @classmethod
    def of(cls, warehouse: Snapshot) -> LoadOptions:
        if "options" not in warehouse.properties:
            raise LookupError(f"No warehouse has been loaded at {warehouse.location}")
        stored_options = warehouse.properties["options"]
        measures_by_name = {table.name: table for table in CHILD_TABLES}
        bridges_by_name = {bridge.table.name: bridge for bridge in BRIDGES}
        return cls(
            load_date=date.fromisoformat(stored_options["load_date"]),
            measures=tuple(
                measures_by_name[name] for name in stored_options["measures"]
            ),
            bridges=tuple(bridges_by_name[name] for name in stored_options["bridges"]),
            cutoff=stored_options["cutoff"]
            and date.fromisoformat(stored_options["cutoff"]),
            keep_unknown=stored_options["keep_unknown"],
            limit_totals=stored_options["limit_totals"],
            quarantine_overflow=stored_options["quarantine_overflow"],
        )


FULL_LOAD = LoadOptions()
ALL_MEASURES = LoadOptions(bridges=())
REVENUE_ONLY = LoadOptions(measures=(BILLING,), bridges=())
ENCOUNTERS_ONLY = LoadOptions(measures=(), bridges=())
BRIDGES_ONLY = LoadOptions(measures=())
