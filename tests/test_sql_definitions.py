"""Test that each job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimspan import plans
from claimspan.plans.definitions import build_sql_query, find_sql_files
from tests.support import assert_same_rows, run_duckdb_sql, get_sample_data_dir

SQL_DEFINED_JOBS = [name for name in plans.__all__ if name in find_sql_files()]


@pytest.fixture(scope="module")
def results(request, spark, awkward_source, empty_source):
    """Yield a mapping from each selected case to a future of its Spark and DuckDB results.

    Cases run concurrently because small jobs spend most of their time waiting.
    """
    sources = {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_source,
        "empty": empty_source,
    }

    def run_spark_and_duckdb(job: str, tables: str):
        source = sources[tables]
        return getattr(plans, job)(spark, source).toArrow(), run_duckdb_sql(
            source, build_sql_query(job)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_spark_and_duckdb, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(results, job, tables):
    actual, expected = results[job, tables].result()
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or tables == "empty"
