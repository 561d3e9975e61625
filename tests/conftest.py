import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from functools import cache

import pytest

from herdflow.folders import Folder
from herdflow.session import build_session
from tests.support import awkward_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a half-hour offset with DST to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark):
    return Folder.fresh(spark, "test")


@contextmanager
def changed(spark, name, value):
    """Temporarily override a Spark config. It must be at its default, as it is unset on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.fixture
def setting(spark):
    """Override Spark session configs for a single test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(changed(spark, name, value))


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@contextmanager
def as_if_large(spark):
    """Force large-table code paths: no broadcasts, single-partition sorts or unsegmented quotas."""
    with (
        changed(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        changed(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr("herdflow.session.SCAN_BYTES_PER_TASK", 0)
        patch.setattr("herdflow.operators.quota.SEGMENT_ROWS", 100)
        patch.setattr("herdflow.operators.skew.HARMLESS_BYTES", 0)
        patch.setattr("herdflow.operators.skew.BUCKET_ROWS", 5)
        patch.setattr("herdflow.operators.skew.BUCKET_CORE_SHARES", 0)
        yield


@pytest.fixture(params=["sample", "awkward", "as_if_large", "empty"])
def situation(request):
    return request.param


@pytest.fixture
def tables(request, situation):
    return request.getfixturevalue(
        "awkward" if situation == "as_if_large" else situation
    )


@pytest.fixture
def result(run_plans, situation, tables, plan):
    """Return the output of the test's ``plan`` on ``tables`` as an Arrow table."""
    return run_plans(situation, tables)[plan].result()


@pytest.fixture(scope="session")
def run_plans(request, spark):
    """Run all plans that the selected tests need for a scenario, concurrently to save time."""

    def run_plan(plan, tables_dir):
        return plan(spark, tables_dir).toArrow()

    @cache
    def run_scenario(scenario, tables_dir):
        cases = [
            item.callspec.params
            for item in request.session.items
            if "result" in item.fixturenames
        ]
        plans = [case["plan"] for case in cases if case["situation"] == scenario]
        with as_if_large(spark) if scenario == "as_if_large" else nullcontext():
            with ThreadPoolExecutor(6) as pool:
                return {plan: pool.submit(run_plan, plan, tables_dir) for plan in plans}

    return run_scenario
