"""Tests that compare each exact-result job with its SQL or brute-force reference.

Each job runs on the sample export and on an edge-case export. Broadcast joins are disabled for
the latter to match execution at scale.
"""

import importlib
import inspect
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from typing import NamedTuple

import pytest

from tests.support import expected
from tests.support.tables import assert_rows_equal, read_export, run_sql
from typeshift import jobs

JOBS = {
    name: job
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    for name, job in inspect.getmembers(
        importlib.import_module(module.name), inspect.isfunction
    )
    if job.__module__ == module.name and not name.startswith("_")
}
JOBS_WITH_SQL = [
    name for name in JOBS if files(jobs).joinpath("sql", f"{name}.sql").is_file()
]
JOBS_WITH_MODEL = [name for name in JOBS if hasattr(expected, name)]


class Run(NamedTuple):
    data_dir: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def run(request, spark):
    """Submit the selected jobs for one export. They are small enough to run concurrently."""
    session = spark.newSession()
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def collect_job_rows(name):
        return JOBS[name](session, data_dir).collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_jobs = [case["name"] for case in cases if case["run"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield Run(
            data_dir,
            {name: pool.submit(collect_job_rows, name) for name in selected_jobs},
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(run, name):
    columns, expected_rows = run_sql(run.data_dir, jobs.equivalent_sql(name))
    rows = run.results[name].result()
    assert_rows_equal(rows, expected_rows)
    assert list(rows[0].asDict()) == columns


@pytest.mark.parametrize("name", JOBS_WITH_MODEL)
def test_job_matches_brute_force_reference(run, name):
    expected_rows = list(getattr(expected, name)(read_export(run.data_dir)))
    assert expected_rows
    assert_rows_equal(run.results[name].result(), expected_rows)
