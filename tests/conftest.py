import os
import time
import uuid
from pathlib import Path

import pytest

from tests import odd_market
from tickwright.distributed.skew import GROUP_ROWS_SETTING
from tickwright.session import build_session
from tickwright.sources import files


@pytest.fixture(scope="session")
def spark():
    # Timestamps collected from Spark use the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Jobs on small inputs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return odd_market.build()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    """Return a data directory containing the small edge-case tables from `odd_market`."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.items():
        odd_market.write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def split_above(spark):
    """Yield a function that sets the row threshold for skewed keys until the test ends."""
    yield lambda threshold: spark.conf.set(GROUP_ROWS_SETTING, str(threshold))
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a function that fails the n-th subsequent table commit after its files are written."""
    create_marker = files.create_marker

    def inject_failure(commit_number: int) -> None:
        calls = []

        def create_marker_or_fail(spark, location):
            calls.append(location)
            if len(calls) == commit_number:
                raise OSError("storage outage made up for the test")
            create_marker(spark, location)

        monkeypatch.setattr(files, "create_marker", create_marker_or_fail)

    return inject_failure


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and reports the shuffle records written per stage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure(action) -> list[int]:
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
        store = sc._jsc.sc().statusStore()
        return [
            store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        ]

    return measure


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-cluster plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
