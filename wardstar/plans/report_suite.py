"""The four standard reports in both of their forms: running them all, and timing one form against the other."""

from __future__ import annotations

import statistics
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardstar.functions.numbers import total
from wardstar.operators.relational import union_all
from wardstar.operators.sizing import sized_shuffles
from wardstar.plans.full_load import load_warehouse
from wardstar.reports import code_pairs, readmissions, revenue, volume
from wardstar.session import run_concurrently
from wardstar.sources.files import Folder, create_scratch_folder
from wardstar.sources.readers import Source, open_source
from wardstar.warehouse.load import stage_load
from wardstar.warehouse.options import FULL_LOAD

Query = Callable[[SparkSession, Source], DataFrame]


@dataclass(frozen=True)
class Report:
    """A report on the normalized tables and on the star schema, and the column whose sum is its checksum."""

    name: str
    source_form: Query
    star_form: Query
    control_column: str


REPORTS = (
    Report(
        "monthly_encounters",
        volume.monthly_encounters_source,
        volume.monthly_encounters_star,
        "total_encounters",
    ),
    Report(
        "top_pairs",
        code_pairs.top_pairs_source,
        code_pairs.top_pairs_star,
        "encounter_count",
    ),
    Report(
        "readmission_rate",
        readmissions.readmission_rate_source,
        readmissions.readmission_rate_star,
        "readmissions_30d",
    ),
    Report(
        "monthly_revenue",
        revenue.monthly_revenue_source,
        revenue.monthly_revenue_star,
        "total_allowed_amount",
    ),
)


def report_suite_run(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the source reports, load the warehouse, run the star reports, and save all eight results.

    `<output>/<report>` is plain Parquet with exactly that report's rows. Only when all eight are written do
    they take the place of the previous run's, which are kept under `<output>/_runs`. Returns the row
    count and control total of each saved result.
    """
    folder = Folder(spark, output or create_scratch_folder(spark, "reports"))
    run = f"_runs/{uuid.uuid4().hex}"

    def save(query: Query, tables: Source, control_column: str) -> tuple[str, str]:
        query(spark, tables).write.parquet(folder.uri(run, query.__name__))
        return query.__name__, control_column

    with sized_shuffles(*_read_activity_tables(spark, source)):
        saved = run_concurrently(
            spark,
            [partial(save, r.source_form, source, r.control_column) for r in REPORTS],
        )
        star = load_warehouse(spark, source, warehouse)
        saved += run_concurrently(
            spark, [partial(save, r.star_form, star, r.control_column) for r in REPORTS]
        )
    for name, _ in saved:
        if name in folder.names(""):
            folder.rename(name, f"{run}/replaced/{name}")
        folder.rename(f"{run}/{name}", name)
    return union_all(
        spark.read.parquet(folder.uri(name)).agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            total(control_column).alias("control_total"),
        )
        for name, control_column in saved
    )


def report_timing_comparison(
    spark: SparkSession, source: Source, warehouse: str | None = None, repeats: int = 1
) -> DataFrame:
    """Seconds per report in both forms, the star schema's speedup, and the time that its load took.

    Each figure is the median of `repeats` runs after a warm-up. The readmission and revenue reports
    mean slightly different things in their two forms, so their row counts are shown too.
    """
    started = time.perf_counter()
    star = stage_load(spark, source, FULL_LOAD, warehouse).publish()
    load_seconds = time.perf_counter() - started

    def measure(query: Query, tables: Source) -> tuple[int, float]:
        row_count = query(spark, tables).count()
        return row_count, statistics.median(
            _time_query(query, spark, tables) for _ in range(repeats)
        )

    with sized_shuffles(*_read_activity_tables(spark, source)):
        timings = [
            (r.name, *measure(r.source_form, source), *measure(r.star_form, star))
            for r in REPORTS
        ]
    columns = "report_name string, source_rows long, source_seconds double, star_rows long, star_seconds double"
    return spark.createDataFrame(timings, columns).withColumns(
        {
            "speedup": col("source_seconds") / col("star_seconds"),
            "load_seconds": lit(load_seconds),
        }
    )


def _read_activity_tables(spark: SparkSession, source: Source) -> list[DataFrame]:
    return list(map(open_source(spark, source).read, FULL_LOAD.activity_tables))


def _time_query(query: Query, spark: SparkSession, tables: Source) -> float:
    """From building the query to its last row. The rows are computed in full and then discarded."""
    started = time.perf_counter()
    query(spark, tables).write.format("noop").mode("append").save()
    return time.perf_counter() - started
