"""Compare each deterministic job with its DuckDB SQL or brute-force reference implementation."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartloom.jobs import JOBS
from chartloom.session import session_settings
from tests.support import LOW_THRESHOLD_CONF, brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, sql_path

JOBS_WITH_SQL = [job for job in JOBS if sql_path(job).exists()]
JOBS_WITH_BRUTE_FORCE = [job for job in JOBS if hasattr(brute_force, job)]

# These jobs have no exact expected result and are tested separately against error bounds or acceptance criteria.
OPEN_ENDED = [
    "answer_doctor_prompt",
    "answer_doctor_prompts",
    "approx_observation_percentiles",
    "approx_patients_per_code",
    "expense_model",
    "patient_segments",
    "readmission_risk_model",
    "similar_patients",
    "treatment_suggestions",
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    """Return the input directory for the realistic, edge-case or empty dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def written_plans(spark, data_dir):
    """Capture the physical plan of every DataFrame the jobs write for this dataset."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget

    def capture_plan_and_get_writer(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write_getter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(capture_plan_and_get_writer))
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd, written_plans):
    """Return a future for each selected job. Jobs run concurrently because a single small job leaves cores idle."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    selected_jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.callspec.params
    )

    def run_job(job):
        table_kwargs = (
            {"table": job} if "table" in inspect.signature(JOBS[job]).parameters else {}
        )
        return JOBS[job](spark, data_dir, **table_kwargs).toArrow()

    with session_settings(
        spark, LOW_THRESHOLD_CONF if data_dir == odd else {}
    ), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dir, job):
    assert_matches_sql(results[job].result(), job, data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force(results, data_dir, job):
    assert_same_rows(results[job].result(), getattr(brute_force, job)(data_dir))


def test_write_plans_have_no_cross_joins_or_row_wise_python_udfs(
    results, written_plans
):
    assert not [
        plan
        for plan in written_plans
        if re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)
    ]
