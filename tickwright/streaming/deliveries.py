"""Streaming jobs that process the record batches delivered to the consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.moves import ANOMALY_THRESHOLD_PCT
from tickwright.operators import decoding
from tickwright.operators.ingestion import SERVING_LAYOUT, SERVING_COLUMNS, ingest_new
from tickwright.sources.inputs import stream_input
from tickwright.sources.scratch import new_scratch_folder
from tickwright.streaming.runner import run_foreach_batch, run_writer


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write archive, serving, alert, quarantine and summary outputs; return the serving table."""
    output = output or new_scratch_folder(spark, "stream_ingest")
    batches = stream_input(spark, data_dir, "stream_batches")
    run_foreach_batch(batches, ingest_new, output, "ingest", interval)
    return (
        SERVING_LAYOUT.at(spark, output)
        .read()
        .select(*SERVING_COLUMNS, "batch_id", "pos")
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    threshold: float = ANOMALY_THRESHOLD_PCT,
) -> DataFrame:
    """Emit an alert for each delivered record whose price change exceeds `threshold` percent."""
    output = output or new_scratch_folder(spark, "stream_anomaly_alerts")
    batches = stream_input(spark, data_dir, "stream_batches")
    alerts = decoding.build_alerts(
        decoding.classify_records(decoding.decode(batches), threshold)
    )
    # The query is stateless, so Spark's file sink is enough for exactly-once output.
    path = f"{output}/anomaly_alerts"
    writer = alerts.writeStream.format("parquet").option("path", path)
    run_writer(writer, output, "anomaly_alerts", interval)
    return spark.read.schema(alerts.schema).parquet(path)
