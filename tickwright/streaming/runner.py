"""Helpers for running streaming queries and maintaining hour-partitioned ledger tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickwright.session import configure
from tickwright.sources.table import LOOKUP_PAGE_ROWS, TableSpec, Table


def run_writer(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> None:
    """Run the query until all available input is processed or, with `interval`, until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output}/_checkpoints/{name}")
    writer.trigger(**trigger).start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    output: str,
    name: str,
    interval: str | None,
) -> None:
    """Call `batch_fn(batch, output)` for each micro-batch. `batch_fn` must be idempotent."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) in the session of a stateful stream.
        configure(batch.sparkSession)
        batch_fn(batch, output)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_writer(writer, output, name, interval)


def ledger_spec(
    name: str,
    columns_ddl: str,
    time: str,
    key: Sequence[str] = (),
    precedence: Sequence[str] = (),
) -> TableSpec:
    """Build a table spec for lookups on the `time` column, adding an `hour` partition column."""
    schema = f"{columns_ddl}, hour string"
    return TableSpec(
        name, schema, key, precedence, ("hour",), (time,), page_rows=LOOKUP_PAGE_ROWS
    )


def with_hour_partition(table: Table, df: DataFrame) -> DataFrame:
    """Add the `hour` partition column, derived from the ledger table's time column."""
    return df.withColumn(
        "hour", F.date_format(table.layout.sort_by[0], "yyyy-MM-dd-HH")
    )


def lookup_ledger_rows(table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Return the ledger rows matching `lookup_keys`, which must include the table's time column."""
    return table.read(matching=with_hour_partition(table, lookup_keys))


def upsert_and_read_groups(
    table: Table, df: DataFrame, *group_columns: str
) -> DataFrame:
    """Upsert `df` into a ledger table and return all stored rows for the affected groups."""
    is_first_write = not table.exists()
    table.upsert(with_hour_partition(table, df))
    return (
        table.read()
        if is_first_write
        else lookup_ledger_rows(table, df.select(*group_columns))
    )
