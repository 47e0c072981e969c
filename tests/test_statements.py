"""Every job with a reference SQL query returns exactly the same columns and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target

from creditloom.cli import discover_jobs
from creditloom.statements import load_job_sql
from tests.support.compare import assert_same_table, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_job_sql(job)
}

# These jobs have thresholds that the small dataset (1,000 loans) does not reach.
MEDIUM_DATASET_JOBS = ("default_rate_by_segment", "dashboard_sample")

CASES = [
    (name, "medium_dir" if name in MEDIUM_DATASET_JOBS else "small_dir")
    for name in JOBS_WITH_SQL
]
CASES += [(name, "odd_dir") for name in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def started_jobs(spark, request):
    """Yield futures for the selected cases. Jobs run four at a time because they mostly wait on tiny tables."""

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS_WITH_SQL[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "started_jobs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    wrap_target = inheritable_thread_target(spark)
    yield {
        (case["name"], case["folder"]): pool.submit(
            wrap_target(run_job), case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_output_matches_reference_sql(started_jobs, request, name, folder):
    expected = run_sql(
        load_job_sql(JOBS_WITH_SQL[name]), request.getfixturevalue(folder)
    )
    assert expected.num_rows > 0
    assert_same_table(started_jobs[name, folder].result(), expected)
