"""Consumer jobs that decode and ingest delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import calls, decoding, signals, watchlists
from tickwright.operators.ingestion import (
    SERVING_LAYOUT,
    SERVING_PRICES_LAYOUT,
    SUMMARIES_LAYOUT,
    Ingestion,
    ingest_new,
    seed_serving,
    with_merge_actions,
)
from tickwright.sources.inputs import read_for_parsing, read_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import publish


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered record into a typed tick, or report the stage at which it fails."""
    return decoding.decode(read_input(spark, data_dir, "stream_batches")).select(
        *("batch_id", "pos", "problem", "symbol", "name", "source"),
        *("price", "price_change", "pct_change", "volume", "ts"),
    )


def record_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return the ingestion outcome of every delivered record."""
    ingestion = _create_ingestion(
        spark, data_dir, output or new_scratch_folder(spark, "record_outcomes")
    )
    ingestion.quarantine()
    return ingestion.records.select(
        "batch_id", "pos", "archived", "served", "anomaly", "outcome"
    )


def ingest_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered records (archive, upsert, alert, quarantine) and summarise each batch."""
    output = output or new_scratch_folder(spark, "ingest_batches")
    ingest_new(read_input(spark, data_dir, "stream_batches"), output)
    return SUMMARIES_LAYOUT.at(spark, output).read()


def archive_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the delivered records to the raw JSON archive by hour, and read it back."""
    archive = _create_ingestion(
        spark, data_dir, output or new_scratch_folder(spark, "archive_write")
    ).archive()
    return archive.read().select("object_key", "batch_id", "pos", "body")


def serving_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered records into a serving table seeded with the stored ticks."""
    output = output or new_scratch_folder(spark, "serving_upsert")
    tick_writes = read_input(spark, data_dir, "ticks")
    ingestion = _create_seeded_ingestion(spark, data_dir, output)
    ingestion.quarantine()
    return with_merge_actions(ingestion.serve().read(), tick_writes)


def batches_to_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the batches, recompute reports for affected symbols and publish ranking changes."""
    output = output or new_scratch_folder(spark, "batches_to_ranking")
    tick_writes = read_input(spark, data_dir, "ticks")
    watchlists_df = read_input(spark, data_dir, "watchlists")
    old_reports = materialize(signals.reports(tick_writes))

    ingestion = _create_seeded_ingestion(spark, data_dir, output)
    ingestion.quarantine()
    ingestion.serve()

    updated_symbols = ingestion.records.filter("served").select("symbol").distinct()
    prices = SERVING_PRICES_LAYOUT.at(spark, output).read(matching=updated_symbols)
    merged_prices = materialize(prices.select("symbol", "ts", "price"))
    new_reports = old_reports.join(updated_symbols, "symbol", "left_anti").unionByName(
        signals.reports(merged_prices)
    )
    new_reports = publish(new_reports, output, "reports")
    changes = watchlists.ranking_changes(
        watchlists.rank_by_confidence(watchlists_df, old_reports),
        watchlists.rank_by_confidence(watchlists_df, new_reports),
    )
    return publish(changes, output, "ranking_changes")


def batches_to_tool_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the batches, then run every tool call against the stored serving table."""
    output = output or new_scratch_folder(spark, "batches_to_tool_results")
    ingestion = _create_seeded_ingestion(spark, data_dir, output)
    ingestion.quarantine()
    serving = ingestion.serve().read()

    tool_calls = read_for_parsing(spark, data_dir, "tool_calls").drop("question")
    watchlists_df = read_input(spark, data_dir, "watchlists")
    tools = calls.Toolbox.prepare(
        materialize(calls.validate(tool_calls)), serving, watchlists_df
    )
    return publish(calls.explode_results(tools), output, "tool_results")


def _create_ingestion(spark: SparkSession, data_dir: str, output: str) -> Ingestion:
    return Ingestion(read_input(spark, data_dir, "stream_batches"), output)


def _create_seeded_ingestion(
    spark: SparkSession, data_dir: str, output: str
) -> Ingestion:
    """Seed the serving table with the stored ticks and create an ingestion that targets it."""
    is_first_run = not SERVING_LAYOUT.at(spark, output).exists()
    seed_serving(read_input(spark, data_dir, "ticks"), output)
    return Ingestion(
        read_input(spark, data_dir, "stream_batches"), output, are_new=is_first_run
    )
