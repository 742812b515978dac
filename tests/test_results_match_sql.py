"""Check that each job with a same-named SQL file matches that query's result on every dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from presslake.cli import discover_jobs
from presslake.plans.measure import get_physical_plan
from tests.conftest import FORCE_SHUFFLE_CONF
from tests.support.compare import SQL_FILES, assert_matches_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(name, spark, data_dir):
    result = discover_jobs()[name](spark, data_dir)
    assert_matches_sql(result, SQL_FILES[name], data_dir)
    assert_scalable(result)


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked_too():
    """Check the plan of every write, since a job that stores its result returns only a scan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected checks concurrently, because one small job leaves most cores idle."""
    shuffle_session = spark.newSession()
    for name, value in FORCE_SHUFFLE_CONF.items():
        shuffle_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (shuffle_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                check, case["name"], *inputs[case["data"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL_FILES.keys() & discover_jobs().keys()))
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(checks, name, data):
    checks[name, data].result()
