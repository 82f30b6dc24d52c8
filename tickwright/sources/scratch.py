"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tickwright.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickwright-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def _get_library_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/tickwright"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a shared folder whose name starts with `prefix`."""
    return f"{_get_library_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def workspace(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a shared folder for one operator's intermediate results, deleted on exit."""
    return files.transient_folder(spark, _get_library_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet files so the optimizer has accurate size statistics.

    Iterative joins need this: checkpoints inherit size estimates, which compound each iteration.
    If `within` is a `workspace` folder, the staged files are deleted with it.
    """
    parent = within or _get_library_folder(rows.sparkSession)
    return store(rows, f"{parent}/stage-{uuid.uuid4().hex}")


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to the new `folder` and read them back.

    Upstream shuffle files are not needed after the write, so Spark may delete them immediately.
    """
    spark = rows.sparkSession
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(folder)
