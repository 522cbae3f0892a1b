"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tallyard.plans
from tallyard.crosscheck import build_statement
from tallyard.jobs import JOBS
from tests.damage import write_corrupted_copy
from tests.support import assert_matches_sql, sample_dir, write_tables

JOBS_WITH_SQL = {
    path.stem for path in Path(tallyard.plans.__file__).parent.rglob("*.sql")
} & set(JOBS)

# These jobs report on every query or column, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "nightly_full_refresh": 9,
    "nightly_report_document": 18,
    "capped_value_monitor": 10,
    "extract_row_conservation": 3,
    "text_width_profile": 28,
}


def run_checks_concurrently(request, check):
    """Run ``check`` in a thread pool for the jobs of all selected tests that use the fixture.

    On small inputs, query planning dominates, so running jobs serially leaves cores idle.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in job_names}


@pytest.fixture(scope="module", params=["sample", "damaged"])
def comparisons(request, spark, tmp_path_factory):
    data_dir = sample_dir("sf0.001")
    if request.param == "damaged":
        data_dir = write_corrupted_copy(
            sample_dir("sf0.01"), tmp_path_factory.mktemp("damaged")
        )

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), build_statement(name), data_dir)

    return run_checks_concurrently(request, compare)


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        request, lambda name: JOBS[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_matches_reference_query(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(results_without_input, name):
    assert len(results_without_input[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
