"""Tests for output tables: upserts, atomic commits, compaction and partition pruning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwright.sources import files
from tickwright.sources import table as tables
from tickwright.sources.table import TableSpec, publish, read_published

SCHEMA = "key int, version int, value string, day string"
VERSIONED_LAYOUT = TableSpec(
    "t", SCHEMA, key=("key",), precedence=("version",), partition_by=("day",)
)


@pytest.fixture
def table(spark, tmp_path):
    return VERSIONED_LAYOUT.at(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_missing_and_empty_tables_read_as_empty(table, rows):
    assert not table.exists()
    assert (
        table.read().columns == ["key", "version", "value", "day"]
        and table.read().isEmpty()
    )
    table.upsert(rows())
    table.upsert(rows())
    assert table.exists() and table.read().isEmpty()


def test_upsert_resolves_conflicts_by_precedence_then_write_order(table, rows):
    table.upsert(
        rows((1, 5, "newest", "01"), (1, 4, "old", "01"), (2, 1, "first", "02"))
    )
    table.upsert(rows((1, 3, "late", "01"), (2, 1, None, "02"), (3, None, "new", "02")))
    expected = [(1, 5, "newest", "01"), (2, 1, None, "02"), (3, None, "new", "02")]
    assert collect_sorted(table.read()) == expected


@pytest.mark.parametrize("heavy_above", [20, 1000])
def test_upsert_by_range_matches_default_upsert(
    spark, rows, tmp_path, split_above, heavy_above
):
    split_above(heavy_above)
    hot_key_rows = [(1, version, f"rewrite {version}", "01") for version in range(100)]
    edge_cases = [
        (None, 1, "old", "01"),
        (None, 2, None, "01"),
        (3, 1, "undated", None),
    ]
    edge_cases += [
        (2, None, "unranked", "02"),
        (2, -1, "ranked", "02"),
        (4, None, "", "02"),
    ]
    expected = [
        hot_key_rows[-1],
        *(row for row in edge_cases if row[2] not in ("old", "unranked")),
    ]
    for by_range in (False, True):
        table = VERSIONED_LAYOUT.at(spark, str(tmp_path / str(by_range)))
        table.upsert(rows(*hot_key_rows, *edge_cases, *edge_cases), by_range)
        table.upsert(rows(), by_range)
        assert Counter(map(tuple, table.read().collect())) == Counter(expected)


def test_uncommitted_write_is_not_visible(table, rows, fail_commit):
    table.upsert(rows((1, 1, "kept", "01")))
    fail_commit(1)
    with pytest.raises(OSError):
        table.replace(rows((2, 1, "lost", "01")))
    assert collect_sorted(table.read()) == [(1, 1, "kept", "01")]


def test_snapshot_stays_readable_after_table_is_overwritten_from_it(table, rows):
    table.upsert(rows((1, 1, "a", "01")))
    snapshot = table.read()
    table.replace(snapshot.withColumn("key", F.lit(2)))
    assert collect_sorted(table.read()) == [(2, 1, "a", "01")]
    assert collect_sorted(snapshot) == [(1, 1, "a", "01")]
    assert len(table.superseded()) == 1


def test_repeated_upserts_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 2)
    expected, folder_counts = {}, []
    for step in range(1, 9):
        row = (step % 3, 0, f"step {step}", f"0{step % 3}")
        if step == 5:
            table.replace(rows(row))
            expected.clear()
        else:
            table.upsert(rows(row))
        expected[row[0]] = row
        assert collect_sorted(table.read()) == sorted(expected.values())
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 1, 2, 1, 1, 2, 3, 1]


def test_filtered_read_prunes_partitions(table, rows, tmp_path):
    table.upsert(rows((1, 1, "a", "01"), (2, 1, "b", "01"), (3, 1, "c", "02")))
    for file in tmp_path.glob("t/*/day=02/*.parquet"):
        file.write_text("corruption made up for the test")
    lookup_keys = rows((2, None, None, "01")).select("day", "key")
    assert collect_sorted(table.read(matching=lookup_keys)) == [(2, 1, "b", "01")]


def test_filtered_read_shuffles_only_partitions_with_multiple_writes(
    spark, table, rows, shuffled_rows
):
    unchanged_rows = [(key, 1, "once", "01") for key in range(1000)]
    table.upsert(rows(*unchanged_rows, (1000, 1, "old", "02")))
    table.upsert(rows((1000, 2, "new", "02")))
    actual = table.read(matching=spark.range(1001).toDF("key"))
    assert sum(shuffled_rows(actual.collect)) <= 2
    assert collect_sorted(actual) == [*unchanged_rows, (1000, 2, "new", "02")]


@pytest.mark.parametrize("columns", [["key"], ["day", "key"]])
def test_filtered_read_handles_null_keys_duplicate_keys_and_empty_filter(
    table, rows, columns
):
    table.upsert(
        rows((1, None, None, "01"), (2, 1, "old", "02"), (None, 1, "keyless", "02"))
    )
    table.upsert(
        rows((2, 1, "new", "02"), (None, 2, "keyless", "02"), (3, 1, "", "03"))
    )
    latest_rows = [(1, None, None, "01"), (2, 1, "new", "02"), (3, 1, "", "03")]
    for expected in (latest_rows, latest_rows[:1], latest_rows[1:2]):
        lookup_keys = rows(*expected, *expected, (None, None, None, "02"))
        assert (
            collect_sorted(table.read(matching=lookup_keys.select(columns))) == expected
        )
    assert table.read(matching=rows().select(columns)).isEmpty()


def test_publish_overwrites_entire_table(spark, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path), "report")
    publish(rows((1, 1, "a", "x")), str(tmp_path), "report", ["day"])
    publish(rows((2, 1, "b", "y")), str(tmp_path), "report", ["day"])
    assert collect_sorted(read_published(spark, str(tmp_path), "report")) == [
        (2, 1, "b", "y")
    ]


def test_cleanup_deletes_only_folders_from_current_run(table, rows, monkeypatch):
    table.upsert(rows((1, 1, "earlier run", "01")))
    previous_run_folders = table.folders()
    monkeypatch.setattr(files, "_own_folders", set())
    table.upsert(rows((1, 2, "this run", "01")))
    table.shrink()
    assert table.superseded() == previous_run_folders and len(table.folders()) == 1
    assert collect_sorted(table.read()) == [(1, 2, "this run", "01")]
