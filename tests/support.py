"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

START = dt.datetime(2026, 3, 2, 14, 30)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def create_ticks_df(spark: SparkSession, **prices: Sequence[float]) -> DataFrame:
    """Create a DataFrame of ticks, one second apart, for each symbol passed as a keyword."""
    rows = [
        (symbol, at(i), float(price))
        for symbol, series in prices.items()
        for i, price in enumerate(series)
    ]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, price double")


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = records(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def run_sql(query: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        result = connection.sql(query)
        return [
            dict(zip(result.columns, map(_normalise_value, row)))
            for row in result.fetchall()
        ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a small tolerance."""
    actual = records(actual) if isinstance(actual, DataFrame) else list(actual)
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys()
        mismatched_columns = [
            name for name in row if not _values_match(row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n found {row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _normalise_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict):
        values = [row[name] for name in sorted(row)]
        exact_values = [repr(value) for value in values if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.8g}" for value in values if isinstance(value, float)
        ]

    return sorted(
        ({k: _normalise_value(v) for k, v in row.items()} for row in rows), key=sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
