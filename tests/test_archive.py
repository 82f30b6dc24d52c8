"""Tests for reading, replaying, reconciling and compacting the raw archive."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import Record
from tests.support import assert_same_rows
from tickwright.operators import archive
from tickwright.operators.ingestion import SERVING_LAYOUT, SERVING_COLUMNS
from tickwright.plans import archivist
from tickwright.sources.inputs import read_input
from tickwright.sources.table import Table, read_published


@pytest.fixture(scope="module")
def objects(odd_tables):
    return odd_tables["archive_objects"]


def get_archive_folder(key: str) -> str:
    match = re.match(r"raw/year=\d{4}/month=\d\d/day=\d\d/hour=\d\d/", key, re.ASCII)
    return match[0] if match else "other"


def test_read_parses_object_body_and_partition_hour(spark, odd_dir, objects):
    expected = []
    for obj in objects:
        key, record = obj["object_key"], Record.from_text(obj["body"])
        try:
            hour = dt.datetime.strptime(
                get_archive_folder(key), "raw/year=%Y/month=%m/day=%d/hour=%H/"
            )
        except ValueError:
            hour = None
        tick = {name: value for name, value in record.typed().items() if name != "name"}
        expected.append(
            {"object_key": key, "folder_hour": hour, "problem": record.problem, **tick}
        )
    assert_same_rows(archivist.archive_read(spark, odd_dir), expected)


def test_replay_rebuilds_serving_table_after_failed_commit(
    spark, odd_dir, objects, tmp_path, fail_commit
):
    output_dir = str(tmp_path)
    expected = brute_force.replay_archive(objects).values()
    fail_commit(2)
    with pytest.raises(OSError):
        archivist.archive_replay(spark, odd_dir, output_dir)

    assert_same_rows(archivist.archive_replay(spark, odd_dir, output_dir), expected)
    assert_same_rows(
        SERVING_LAYOUT.at(spark, output_dir).read().select(*SERVING_COLUMNS),
        [{name: row[name] for name in SERVING_COLUMNS} for row in expected],
    )
    unservable_df = read_published(spark, output_dir, "unservable_objects").dropna()
    assert unservable_df.count() == len(objects) - sum(
        row["copies"] for row in expected
    )


def test_reconciliation_reports_every_mismatch(spark, odd_dir, odd_tables, objects):
    archived = brute_force.replay_archive(objects)
    archived_days = {ts.date() for _, ts in archived}
    latest_ticks = brute_force.get_latest_ticks(odd_tables["ticks"])
    served = {
        key: tick
        for key, tick in latest_ticks.items()
        if tick["ts"].date() in archived_days
    }

    def get_values(ticks, key):
        return (
            (float(ticks[key]["price"]), ticks[key]["volume"])
            if key in ticks
            else (None, None)
        )

    findings_df = archivist.archive_serving_reconcile(spark, odd_dir)
    expected = []
    for key in archived.keys() | served.keys():
        archive_vals = get_values(archived, key)
        served_vals = get_values(served, key)
        if archive_vals != served_vals:
            unmatched_finding = "only_archive" if key in archived else "only_serving"
            finding = (
                "differs" if key in archived and key in served else unmatched_finding
            )
            row = (
                *key,
                finding,
                archive_vals[0],
                served_vals[0],
                archive_vals[1],
                served_vals[1],
            )
            expected.append(dict(zip(findings_df.columns, row)))
    assert len({row["finding"] for row in expected}) == 3
    assert_same_rows(findings_df, expected)


def test_compaction_does_not_drop_or_duplicate_objects(
    spark, odd_dir, objects, tmp_path
):
    archivist.archive_compaction(spark, odd_dir, str(tmp_path))
    manifest_df = archivist.archive_compaction(spark, odd_dir, str(tmp_path))

    objects_by_folder = {}
    for obj in objects:
        objects_by_folder.setdefault(get_archive_folder(obj["object_key"]), []).append(
            obj
        )
    expected = [
        {
            "folder": folder,
            "objects": len(folder_objects),
            "body_bytes": sum(len(obj["body"].encode()) for obj in folder_objects),
            "first_key": min(obj["object_key"] for obj in folder_objects),
            "last_key": max(obj["object_key"] for obj in folder_objects),
            "last_written": max(obj["written_at"] for obj in folder_objects),
            "files": 1,
        }
        for folder, folder_objects in objects_by_folder.items()
    ]
    assert_same_rows(manifest_df, expected)

    assert spark.read.parquet(str(tmp_path / "compacted_archive")).count() == len(
        objects
    )
    compacted_df = archive.COMPACTED_LAYOUT.at(spark, str(tmp_path)).read()
    assert_same_rows(compacted_df.drop("hour"), objects)
    partition_df = compacted_df.filter(F.col("hour") == "2026-03-02-14")
    assert partition_df.select(F.input_file_name()).distinct().count() == 1


def test_compaction_with_missing_object_is_not_published(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df, check: original_replace(table, df.offset(1), check),
    )
    with pytest.raises(archive.CompactionError):
        archive.compact(read_input(spark, odd_dir, "archive_objects"), str(tmp_path))
    assert not archive.COMPACTED_LAYOUT.at(spark, str(tmp_path)).exists()
