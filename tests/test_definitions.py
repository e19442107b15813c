"""Test that every job handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtally.catalog import discover_jobs
from adtally.definitions import load_definitions

JOBS = discover_jobs()
DEFINITIONS = load_definitions()


@pytest.fixture(scope="module")
def folders(typical, awkward, empty) -> dict[str, str]:
    return {"typical": typical, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            JOBS[case["name"]], spark, folders[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(runs, name, data):
    rows = runs[name, data].result().collect()
    if name == "column_profile":
        column_stats = [
            (row.total_rows, row.top_value_rows, row.max_length) for row in rows
        ]
        assert column_stats == [(0, 0, None)] * 53
    else:
        assert rows == []
