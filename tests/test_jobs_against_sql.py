"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tripline import catalog
from tripline.operators import slicing

JOBS = catalog.jobs()
SQL_STATEMENTS = catalog.sql_statements()


@pytest.fixture(scope="module", params=["company_logs", "dense_logs", "empty_logs"])
def comparisons(spark, request):
    """Compare the selected jobs on one dataset, concurrently to save time, and return futures keyed by job name."""
    dataset = request.param
    data_dir = request.getfixturevalue(request.param)

    def assert_job_matches_sql(job_name):
        expected = run_sql(data_dir, SQL_STATEMENTS[job_name])
        assert expected.num_rows > 0 or dataset == "empty_logs"
        assert_same_rows(JOBS[job_name](spark, data_dir), expected)

    cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if dataset == "dense_logs":
            patch.setattr(slicing, "SAMPLE_EVERY", 1)
        return {
            case["name"]: pool.submit(assert_job_matches_sql, case["name"])
            for case in cases
            if case["comparisons"] == dataset
        }


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_STATEMENTS])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_STATEMENTS])
def test_job_without_reference_sql_handles_empty_tables(spark, empty_logs, name):
    rows = JOBS[name](spark, empty_logs).collect()
    assert len(rows) == (1008 if name == "login_volume_forecast" else 0)
