"""Input table schemas and readers for batch and streaming jobs.

A data folder holds each table as `<name>.parquet`, either one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.session import configure

SCHEMAS = {
    # Every write to the serving table; per symbol and ts, the highest seq is the current version.
    "ticks": """
        seq bigint, symbol string, ts timestamp, name string, price decimal(12,2),
        price_change decimal(12,2), pct_change decimal(12,4), volume bigint,
        tick_date string, tick_hour string, source string, arrived_at timestamp""",
    # Batches delivered to the consumer; data is a base64-encoded UTF-8 JSON tick record.
    "stream_batches": """
        batch_id bigint, shard int, received_at timestamp,
        records array<struct<kinesis: struct<data: string, partitionkey: string>>>""",
    "archive_objects": "object_key string, written_at timestamp, body string",
    "instruments": "symbol string, name string, start_price decimal(12,2), volatility double",
    "feed_sessions": "session_id bigint, source string, started_at timestamp, stopped_at timestamp",
    "feed_quotes": """
        quote_id bigint, session_id bigint, symbol string, quoted_at timestamp,
        raw_price double, volume bigint, send_status int""",
    "watchlists": "watchlist_id bigint, symbols array<string>",
    "tool_calls": """
        call_id bigint, question_id bigint, watchlist_id bigint, called_at timestamp,
        question string, tool_name string, tool_input string""",
}

MICRO_BATCH_FILES_SETTING = "spark.tickwright.filesPerMicroBatch"
DEFAULT_MICRO_BATCH_FILES = 1000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON strings, repartitioning by its id if it has too few files.

    Parsing costs far more than reading, so the file count must not limit its parallelism.
    """
    df = read_input(spark, data_dir, name)
    if len(df.inputFiles()) < spark.sparkContext.defaultParallelism:
        return df.repartition(df.columns[0])
    return df


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` as a stream that picks up files as they appear."""
    max_files = spark.conf.get(
        MICRO_BATCH_FILES_SETTING, str(DEFAULT_MICRO_BATCH_FILES)
    )
    reader = (
        configure(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
    )
    # The file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
