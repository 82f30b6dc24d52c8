"""Publisher jobs that convert raw quotes to ticks and report on publishing sessions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import publishing
from tickwright.operators.ingestion import SERVING_COLUMNS, ingest_published_records
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import TableSpec, publish

RECORDS = TableSpec(
    "records",
    "key string, value string, ts timestamp, quote_id bigint, shard int",
    partition_by=("shard",),
    sort_by=("key", "ts", "quote_id"),
    format="json",
)


def publish_ticks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = publishing.SHARDS,
) -> DataFrame:
    """Convert quotes to ticks, write them as JSON keyed by symbol and save rejected quotes."""
    output = output or new_scratch_folder(spark, "publish_ticks")
    validated_quotes = _load_screened_quotes(spark, data_dir)
    publish(publishing.get_rejected_quotes(validated_quotes), output, "rejected_quotes")
    ticks = materialize(_enrich_ticks(_build_ticks(validated_quotes), data_dir))
    RECORDS.at(spark, output).replace(publishing.to_keyed_records(ticks, shards))
    return ticks


def quotes_to_serving(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = publishing.SHARDS,
) -> DataFrame:
    """Write the sent records, then backfill the serving table from the stored JSON."""
    output = output or new_scratch_folder(spark, "quotes_to_serving")
    sent_ticks = materialize(
        publishing.filter_sent_ticks(
            _build_ticks(_load_screened_quotes(spark, data_dir))
        )
    )
    ticks = _enrich_ticks(sent_ticks, data_dir)
    records_table = replace(RECORDS, name="sent_records").at(spark, output)
    records_table.replace(publishing.to_keyed_records(ticks, shards))
    return (
        ingest_published_records(records_table.read(), output)
        .read()
        .select(*SERVING_COLUMNS)
    )


def session_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each publishing session's duration and counts, and write an alert per anomaly."""
    output = output or new_scratch_folder(spark, "session_summary")
    ticks = materialize(_build_ticks(_load_screened_quotes(spark, data_dir)))
    sessions = read_input(spark, data_dir, "feed_sessions")
    publish(publishing.session_alerts(ticks, sessions), output, "session_alerts")
    return publish(
        publishing.session_summaries(ticks, sessions), output, "session_summaries"
    )


def session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publishing session's running totals at ten-second intervals."""
    ticks = materialize(_build_ticks(_load_screened_quotes(spark, data_dir)))
    return publishing.session_progress(
        ticks, read_input(spark, data_dir, "feed_sessions")
    )


def _load_screened_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_input(spark, data_dir, "feed_quotes")
    return materialize(
        publishing.validate_quotes(quotes, read_input(spark, data_dir, "instruments"))
    )


def _build_ticks(validated_quotes: DataFrame) -> DataFrame:
    return publishing.with_price_changes(
        publishing.get_accepted_quotes(validated_quotes)
    )


def _enrich_ticks(ticks: DataFrame, data_dir: str) -> DataFrame:
    sessions = read_input(ticks.sparkSession, data_dir, "feed_sessions")
    instruments = read_input(ticks.sparkSession, data_dir, "instruments")
    return publishing.enrich_ticks(ticks, sessions, instruments)
