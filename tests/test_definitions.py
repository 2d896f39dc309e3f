"""Tests that each job returns its expected schema and matches its reference SQL on realistic and messy data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql
from wardstar.definitions import sql_definition
from wardstar.jobs import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def setups(spark, strained, sample_export, messy_export):
    return {"sample": (spark, sample_export), "messy": (strained, messy_export)}


@pytest.fixture(scope="module")
def results(request, setups):
    """Submit the selected jobs up front and yield their futures. Jobs run concurrently because each uses few cores."""

    def run_job(name, dataset):
        result_df = JOBS[name](*setups[dataset])
        return dict(result_df.dtypes), result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    cases = dict.fromkeys(
        (params["name"], params.get("data", "sample")) for params in selected_params
    )
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, setups, name, data):
    expected_columns, expected_rows = run_sql(
        setups[data][1], sql_definition(JOBS[name])
    )
    columns, rows = results[name, data].result()
    assert list(columns) == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_schema(results, name):
    columns, _ = results[name, "sample"].result()
    assert ", ".join(map(" ".join, columns.items())) == EXPECTED_COLUMNS[name]
