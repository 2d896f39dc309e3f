"""Command-line interface: `python -m wardstar COMMAND ...`.

Each job and operation is exposed as a subcommand, with arguments derived from its function signature.
Parameters without a default become positional arguments.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardstar.jobs import JOBS
from wardstar.plans import (
    backfill,
    full_load,
    housekeeping,
    incremental,
    late_billing,
    provider_changes,
    refresh,
)
from wardstar.session import build_session
from wardstar.sources.catalog import register_tables
from wardstar.sources.generate import write_encounter_tables, write_parent_tables
from wardstar.sources.readers import FORMAT_OPTIONS, Export, CatalogSource, Source
from wardstar.sources.store import Snapshot, open_store
from wardstar.warehouse.load import LoadRefused
from wardstar.warehouse.options import LoadOptions

PARSERS = {"int": int, "float": float, "date": date.fromisoformat}


def generate(
    spark: SparkSession, output: str, rows: int = 10_000, seed: int = 0
) -> Snapshot:
    """Write all ten normalized tables with the given number of synthetic rows each."""
    write_parent_tables(spark, rows, output)
    return write_encounter_tables(spark, rows, seed, output)


def load(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    load_date: date | None = None,
    cutoff: date | None = None,
    keep_unknown: bool = False,
    strict: bool = False,
    check_lengths: bool = False,
    run_id: str | None = None,
    namespace: str | None = None,
) -> Snapshot:
    """Rebuild, validate and publish the warehouse, and register it with fresh statistics in its namespace, if any.

    Ages are computed as of the load date, which defaults to the date the run first started.
    """
    run_snapshot = open_store(spark, warehouse).start_over(run_id)
    default_load_date = (
        LoadOptions.of(run_snapshot).load_date
        if run_snapshot.properties
        else date.today()
    )
    options = LoadOptions(
        load_date or default_load_date, cutoff=cutoff, keep_unknown=keep_unknown
    )
    validation_flags = {"strict": strict, "check_lengths": check_lengths}
    return full_load.load_warehouse(
        spark,
        source,
        warehouse,
        options,
        run_id=run_id,
        namespace=namespace,
        **validation_flags,
    )


def register(
    spark: SparkSession, warehouse: str, namespace: str, sizes_only: bool = False
) -> Snapshot:
    """Register the latest warehouse version in a catalog namespace, and keep its tables and statistics in sync.

    With `sizes_only`, updates do not scan modified tables to compute row and column statistics.
    """
    snapshot = open_store(spark, warehouse)
    register_tables(
        snapshot,
        LoadOptions.of(snapshot).star_tables,
        namespace,
        analyze=not sizes_only,
    )
    return snapshot


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the current version of any table at a location, such as a quarantine table or the load log."""
    store = open_store(spark, location)
    if table not in store.tables:
        raise LookupError(
            f"The tables at {location} are: {', '.join(sorted(store.tables)) or 'none'}"
        )
    return store.read(store.tables[table])


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """List the folders in a store that its latest version does not reference."""
    return open_store(spark, location).unused_folders()


OPERATIONS = (
    generate,
    load,
    register,
    refresh.refresh_warehouse,
    incremental.load_increment,
    incremental.load_days,
    backfill.backfill_encounters,
    backfill.backfill_children,
    late_billing.apply_billing_feed,
    late_billing.rebuild_claim_fact,
    late_billing.store_revenue_summary,
    late_billing.refresh_revenue_summary,
    provider_changes.apply_provider_changes,
    provider_changes.record_provider_history,
    housekeeping.refresh_age_groups,
    housekeeping.compact,
    read_table,
    unused_folders,
)

COMMANDS = {operation.__name__: operation for operation in OPERATIONS} | JOBS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardstar", description="A hospital data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        docstring = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        _add_parameters(subparser, func)
        if inspect.signature(func).return_annotation == "DataFrame":
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result as Parquet to a new folder",
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                default=50,
                help="rows to print otherwise",
            )
            subparser.add_argument(
                "--explain",
                action="store_true",
                help="also print the plan of the result",
            )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        type_name = parameter.annotation.removesuffix(" | None")
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=PARSERS.get(type_name, str))
        elif type_name == "bool":
            subparser.add_argument(flag, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                flag,
                type=PARSERS.get(type_name, str),
                default=parameter.default,
                help=help_text,
            )
        if parameter.name == "source":
            subparser.add_argument(
                "--format",
                choices=[*FORMAT_OPTIONS, "catalog"],
                help="if not Parquet or a store",
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    source_format = args.pop("format", None)
    output_options = {
        name: args.pop(name) for name in ("save", "show", "explain") if name in args
    }
    spark = spark or build_session()
    if source_format == "catalog":
        args["source"] = CatalogSource(spark, args["source"])
    elif source_format:
        args["source"] = Export(spark, args["source"], source_format)

    try:
        result = COMMANDS[command](spark, **args)
    except LoadRefused as error:
        print(f"Load refused: {error}", file=sys.stderr)
        return 1

    if isinstance(result, DataFrame):
        _output_result(result, **output_options)
    elif isinstance(result, Snapshot):
        print(f"{result.location} is at version {result.version}")
    else:
        print(*result, sep="\n")
    return 0


def _output_result(
    result: DataFrame, save: str | None, show: int, explain: bool
) -> None:
    if explain:
        result.explain("formatted")
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=False)
