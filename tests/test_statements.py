"""Check that every job with an exact result matches its reference SQL statement."""

from functools import partial

import pytest

from playrank.jobs import JOBS
from playrank.statements import get_all_statements
from tests.support import assert_same_rows, run_sql, started

STATEMENTS = get_all_statements()
# Map each scenario to its Spark session and input directory fixture names.
SCENARIOS = {
    "odd_rows": ("spark", "awkward_dir"),
    "large_scale_routes": ("cramped", "small_dir"),
    "no_rows": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    job_calls = {}
    for item in request.session.items:
        if item.function is test_job_returns_what_its_statement_says:
            scenario = item.callspec.params["scenario"]
            job = item.callspec.params["job"]
            job_calls[scenario, job] = partial(
                JOBS[job], *map(request.getfixturevalue, SCENARIOS[scenario])
            )
    with started(job_calls) as futures:
        yield futures


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_returns_what_its_statement_says(request, results, scenario, job):
    expected = run_sql(request.getfixturevalue(SCENARIOS[scenario][1]), STATEMENTS[job])
    actual = results[scenario, job].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows or scenario == "no_rows"
