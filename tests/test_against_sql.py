"""Check that every job with reference SQL returns the same columns and rows as DuckDB."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from duewatch import catalog
from tests.comparing import assert_matches_sql, get_sample_tables_dir

JOBS = catalog.jobs()


def _get_reference_sql(name: str) -> str | None:
    package = JOBS[name].__module__.rpartition(".")[0]
    if package == "duewatch.learning":
        return None
    return getattr(importlib.import_module(f"{package}.duckdb_sql"), name.upper(), None)


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}
# Individual steps share their code with the end-to-end jobs, so they only need one dataset.
END_TO_END_JOBS = [
    name for name, job in JOBS.items() if ".steps." not in job.__module__
]
CASES = [
    *(("awkward", name) for name in REFERENCE_SQL),
    *(("sample", name) for name in END_TO_END_JOBS if name in REFERENCE_SQL),
    *(("empty", name) for name in END_TO_END_JOBS),
]


def check(spark, tables_dir, name):
    result_df = JOBS[name](spark, tables_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], tables_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, awkward_tables, empty_tables):
    """Yield a future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    dataset_dirs = {
        "awkward": awkward_tables,
        "sample": get_sample_tables_dir("sf0.001"),
        "empty": empty_tables,
    }
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(check, spark, dataset_dirs[case[0]], case[1])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_returns_expected_output(checks, tables, name):
    checks[tables, name].result()
