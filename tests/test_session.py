"""Tests for Spark session configuration and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from tickwright.session import TUNING_DEFAULTS, configure
from tickwright.sources.scratch import new_scratch_folder, get_shared_folder


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock SparkSession with a YARN master."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_configure_enforces_utc_and_preserves_tuning_overrides(spark):
    tuning_key = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set(tuning_key, "12345")
    assert configure(session).conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get(tuning_key) == "12345"

    session.conf.unset(tuning_key)
    assert configure(session).conf.get(tuning_key) == TUNING_DEFAULTS[tuning_key]


def test_scratch_folder_is_under_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_folder(session, "job").startswith(
        "hdfs:///shared/tickwright/job-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
