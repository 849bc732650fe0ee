"""Tests that each job with a plain SQL equivalent returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from batchwright.jobs import discover_jobs
from batchwright.plans.plain_sql import has_plain_sql, load_plain_sql
from tests.support import assert_tables_equal, run_sql

SQL_JOBS = {name: job for name, job in discover_jobs().items() if has_plain_sql(job)}
END_TO_END_JOBS = [
    name for name, job in SQL_JOBS.items() if ".steps." not in job.__module__
]
# The streaming tests already run the edge-case ("awkward") dataset in micro-batches. It has under
# 100 cases, so every subset of a case's tags is frequent: too many itemsets for any engine to list.
BATCH_JOBS = [
    name
    for name, job in SQL_JOBS.items()
    if ".streaming." not in job.__module__ and name != "frequent_tag_sets"
]
CASES = [("sample", name) for name in END_TO_END_JOBS] + [
    ("awkward", name) for name in BATCH_JOBS
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Yield a future per selected test case. Four run at once, as a small job leaves most cores idle."""
    input_dirs = {"sample": str(data_root / "sf0.01"), "awkward": awkward_dir}
    output_root = tmp_path_factory.mktemp("outputs")

    def assert_job_matches_sql(dataset: str, job_name: str) -> None:
        job = SQL_JOBS[job_name]
        input_dir = input_dirs[dataset]
        writes_output = "output" in inspect.signature(job).parameters
        options = (
            {"output": str(output_root / dataset / job_name)} if writes_output else {}
        )
        expected = run_sql(input_dir, load_plain_sql(job))
        assert expected.num_rows > 0
        assert_tables_equal(job(spark, input_dir, **options), expected)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params["case"] for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            inheritable_thread_target(spark)(assert_job_matches_sql), *case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_plain_sql(comparisons, case):
    comparisons[case].result()
