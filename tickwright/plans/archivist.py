"""Jobs that read, replay, compact and reconcile the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import archive
from tickwright.operators.ingestion import SERVING_LAYOUT, as_serving_rows
from tickwright.sources.inputs import read_for_parsing, read_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import publish


def archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive as typed ticks with their partition hour, flagging unreadable objects."""
    return archive.read_ticks(_read_archive_objects(spark, data_dir))


def archive_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild a lost serving table from the archive so the consumer can resume from it."""
    output = output or new_scratch_folder(spark, "archive_replay")
    validated_objects = materialize(
        archive.validate_objects(_read_archive_objects(spark, data_dir))
    )
    publish(
        archive.get_rejected_objects(validated_objects), output, "unservable_objects"
    )
    ticks = materialize(archive.replay(validated_objects))
    SERVING_LAYOUT.at(spark, output).replace(as_serving_rows(ticks))
    return ticks


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archive into a few large files per hour and return their manifest."""
    output = output or new_scratch_folder(spark, "archive_compaction")
    return archive.build_manifest(
        archive.compact(_read_archive_objects(spark, data_dir), output)
    )


def archive_serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that differ between the archive and serving table, since either write can fail."""
    replayed_ticks = archive.replay(
        archive.validate_objects(_read_archive_objects(spark, data_dir))
    )
    replayed_ticks = materialize(
        replayed_ticks.select("symbol", "ts", "price", "volume")
    )
    return archive.reconcile(replayed_ticks, read_input(spark, data_dir, "ticks"))


def _read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "archive_objects")
