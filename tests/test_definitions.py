"""Check that every batch job with a SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table, run_sql
from vitalgrid.catalog import get_batch_jobs
from vitalgrid.plans.definitions import load_sql_definitions
from vitalgrid.plans.research.fixed_effects import REGRESSORS

JOBS = get_batch_jobs()
SQL_DEFINITIONS = load_sql_definitions()
JOBS_WITH_SQL = sorted(JOBS.keys() & SQL_DEFINITIONS.keys())
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if ".stages." not in JOBS[name].__module__
]
CASES = [
    *(("awkward", name) for name in JOBS_WITH_SQL),
    *((study, name) for study in ("sample", "no_deaths") for name in END_TO_END_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected cases to a thread pool, since a job on small data uses only one core."""

    def assert_job_matches_sql(data_dir: str, name: str) -> None:
        assert_same_table(
            JOBS[name](spark, data_dir), run_sql(data_dir, SQL_DEFINITIONS[name])
        )

    cases = [
        i.callspec.params
        for i in request.session.items
        if "comparisons" in i.fixturenames
    ]
    data_dirs = {
        case["study"]: request.getfixturevalue(case["study"]) for case in cases
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (c["study"], c["name"]): pool.submit(
            assert_job_matches_sql, data_dirs[c["study"]], c["name"]
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("study", "name"), CASES)
def test_job_matches_sql_definition(comparisons, study, name):
    comparisons[study, name].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_DEFINITIONS.keys()))
def test_jobs_without_sql_definition_handle_empty_input(
    spark, no_deaths, tmp_path, name
):
    kwargs = {}
    if name == "score_opioid_involvement":
        JOBS["opioid_involvement_model"](spark, no_deaths, str(tmp_path))
        kwargs["model_dir"] = str(tmp_path)
    unfitted_rows = {
        "rate_ratio_regression": [
            ("intercept", 0, None, None),
            ("year", 0, None, None),
        ],
        "county_panel_regression": [(term, 0, 0, None, None) for term in REGRESSORS],
    }
    assert JOBS[name](spark, no_deaths, **kwargs).collect() == unfitted_rows.get(
        name, []
    )
