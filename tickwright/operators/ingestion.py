"""Consumer-side ingestion of delivered batches into the archive, serving and log tables.

Every table is upserted by key and the latest delivery takes precedence, so ingestion is idempotent
and independent of batch order. The batch and streaming jobs share this code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small
from tickwright.functions.clock import HOUR_US, floor_to_multiple, format_iso
from tickwright.functions.strict_json import JsonField
from tickwright.operators import decoding
from tickwright.session import configure
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import materialize, stage, workspace
from tickwright.sources.table import TableSpec, Table

SERVING_COLUMNS = (
    *("symbol", "ts", "name", "price", "price_change", "pct_change", "volume"),
    *("tick_date", "tick_hour", "source"),
)

ARCHIVE_LAYOUT = TableSpec(
    "archive",
    """object_key string, written_at timestamp, body string, batch_id bigint, pos int,
    year string, month string, day string, hour string""",
    key=("object_key",),
    precedence=("batch_id", "pos"),
    partition_by=("year", "month", "day", "hour"),
    format="json",
)
# Rows seeded from a previous store have no batch_id, so any delivered row supersedes them. Ties
# between seeded rows are broken by `seed_seq`.
SERVING_LAYOUT = TableSpec(
    "serving",
    """symbol string, ts timestamp, name string, price double, price_change double,
    pct_change double, volume bigint, tick_date string, tick_hour string, source string,
    batch_id bigint, pos int, seed_seq bigint, trade_day date""",
    key=("symbol", "ts"),
    precedence=("batch_id", "pos", "seed_seq"),
    partition_by=("trade_day",),
    sort_by=("symbol", "ts"),
)
# Narrow schema for price-only reads: deduplicating a rewritten day shuffles every layout column.
SERVING_PRICES_LAYOUT = replace(
    SERVING_LAYOUT,
    schema="""symbol string, ts timestamp, price double,
    batch_id bigint, pos int, seed_seq bigint, trade_day date""",
)
ALERTS_LAYOUT = TableSpec(
    "alerts",
    """batch_id bigint, pos int, symbol string, ts timestamp, pct_change double, price double,
    received_at timestamp""",
    key=("batch_id", "pos"),
)
QUARANTINE_LAYOUT = TableSpec(
    "quarantine",
    """batch_id bigint, pos int, received_at timestamp, partitionkey string, data string,
    outcome string, reason string""",
    key=("batch_id", "pos"),
)
SUMMARIES_LAYOUT = TableSpec(
    "batch_summaries",
    """batch_id bigint, status string, records_processed bigint, archived bigint, served bigint,
    anomalies bigint, errors bigint""",
    key=("batch_id",),
)

# Archive partition columns and their date format patterns.
_FOLDER_PATTERNS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
_DAY_US = 24 * HOUR_US


@dataclass
class Ingestion:
    """Ingestion steps that write `batches` to the `output` directory, sharing one decoding pass.

    Each step skips rows already in its target table, unless `are_new` is set.
    `keep` persists the decoded records for reuse across steps.
    """

    batches: DataFrame
    output: str
    are_new: bool = False
    keep: Callable[[DataFrame], DataFrame] = materialize

    @cached_property
    def records(self) -> DataFrame:
        """All delivered records, decoded and classified, with the columns the steps write."""
        return self.keep(
            decoding.classify_records(decoding.decode(self.batches))
            .withColumns(
                {
                    **decoding.serving_text_columns(),
                    "object_key": _object_key(),
                    "data": F.when(F.col("reason").isNotNull(), F.col("data")),
                }
            )
            .drop("fields")
        )

    def store_all(self) -> None:
        """Run every step. Summaries are written last, so they act as commit markers."""
        self.archive()
        self.serve()
        self.alert()
        self.quarantine()
        self.summarise()

    def archive(self) -> Table:
        """Archive the raw records, partitioned by the hour they were received."""
        partition_cols = {
            name: F.date_format("received_at", fmt)
            for name, fmt in _FOLDER_PATTERNS.items()
        }
        archived = self.records.filter("archived").withColumns(partition_cols)
        return self._upsert(
            ARCHIVE_LAYOUT, archived.withColumnRenamed("received_at", "written_at")
        )

    def serve(self) -> Table:
        """Upsert the complete ticks into the serving table."""
        return self._upsert(
            SERVING_LAYOUT,
            as_serving_rows(self.records.filter("served")),
            by_range=True,
        )

    def alert(self) -> Table:
        """Write an alert for each anomaly."""
        return self._upsert(ALERTS_LAYOUT, decoding.build_alerts(self.records))

    def quarantine(self) -> Table:
        """Quarantine failed and unserved records with their raw data and rejection reason."""
        return self._upsert(
            QUARANTINE_LAYOUT, self.records.filter(F.col("reason").isNotNull())
        )

    def summarise(self) -> Table:
        """Write one row of counts per batch. A batch is marked failed only if `records` is null."""
        conditions = {
            "records_processed": F.col("outcome") == "processed",
            "archived": F.col("archived"),
            "served": F.col("served"),
            "anomalies": F.col("anomaly"),
            "errors": F.col("outcome") == "error",
        }
        counts = self.records.groupBy("batch_id").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        status = F.when(F.col("records").isNull(), "failed").otherwise("ok")
        statuses = self.batches.select("batch_id", status.alias("status"))
        return self._upsert(
            SUMMARIES_LAYOUT, statuses.join(counts, "batch_id", "left").fillna(0)
        )

    def _upsert(
        self, layout: TableSpec, df: DataFrame, by_range: bool = False
    ) -> Table:
        table = layout.at(df.sparkSession, self.output)
        if self.are_new:
            table.upsert(df, by_range)
        else:
            _upsert_if_newer(table, df)
        return table


def _upsert_if_newer(table: Table, df: DataFrame) -> None:
    """Upsert the rows of `df` that have a new key or a higher precedence than the stored row."""
    if table.exists():
        layout = table.layout
        key_cols = list(layout.key)
        precedence = F.struct(F.lit(0), *layout.precedence)
        existing = table.read(matching=df.select(*layout.partition_by, *key_cols))
        df = materialize(
            df.select(*table.schema.names)
            .join(
                existing.select(*key_cols, precedence.alias("held")), key_cols, "left"
            )
            .filter(F.col("held").isNull() | (precedence > F.col("held")))
        )
        if df.isEmpty():
            return
    table.upsert(df)


def ingest_new(batches: DataFrame, output: str) -> None:
    """Ingest the batches that have no summary in `output` yet, so a rerun is a no-op."""
    summaries = SUMMARIES_LAYOUT.at(batches.sparkSession, output)
    if summaries.exists():
        ingested = summaries.read(matching=batches.select("batch_id"))
        batches = batches.join(
            broadcast_if_small(ingested.select("batch_id")), "batch_id", "left_anti"
        )
        if batches.isEmpty():
            return
    # Staging to Parquet gives each step column pruning, so record bodies are read only once.
    with workspace(batches.sparkSession, "ingestion") as scratch:
        Ingestion(
            batches, output, are_new=True, keep=partial(stage, within=scratch)
        ).store_all()


def as_serving_rows(ticks: DataFrame) -> DataFrame:
    """Conform `ticks` to `SERVING_LAYOUT`. Missing precedence columns are null and rank lowest."""
    missing_cols = [
        name for name in SERVING_LAYOUT.precedence if name not in ticks.columns
    ]
    null_cols = dict.fromkeys(missing_cols, F.lit(None).cast("bigint"))
    return ticks.withColumns({**null_cols, "trade_day": F.to_date("ts")})


def seed_serving(writes: DataFrame, output: str) -> Table:
    """Seed the serving table in `output` from a write log, unless it is already seeded."""
    table = SERVING_LAYOUT.at(writes.sparkSession, output)
    if (
        not table.exists()
        or table.read().filter(F.col("seed_seq").isNotNull()).isEmpty()
    ):
        table.upsert(
            as_serving_rows(writes.withColumnRenamed("seq", "seed_seq")), by_range=True
        )
    return table


def ingest_published_records(records: DataFrame, output: str) -> Table:
    """Parse published records and upsert the latest quote per key into the serving table."""
    parsed = decoding.with_parsed_tick(
        records.select("quote_id", "value").toDF("seed_seq", "body")
    )
    ticks = parsed.filter(decoding.serving_rejection_reason().isNull()).withColumns(
        decoding.serving_text_columns()
    )
    table = SERVING_LAYOUT.at(records.sparkSession, output)
    _upsert_if_newer(table, as_serving_rows(ticks))
    return table


def read_ticks(
    spark: SparkSession, data_dir: str, serving_dir: str | None = None
) -> DataFrame:
    """Read the serving table from the consumer output `serving_dir` if set, else the input ticks."""
    if serving_dir:
        return SERVING_LAYOUT.at(configure(spark), serving_dir).read()
    return read_input(spark, data_dir, "ticks")


def with_merge_actions(serving: DataFrame, writes: DataFrame) -> DataFrame:
    """Label each serving row as kept, replaced or inserted relative to `writes`."""
    key_cols = list(SERVING_LAYOUT.key)
    is_delivered = F.col("batch_id").isNotNull()
    # Join only the delivered rows to avoid shuffling the bulk of the table.
    delivered = materialize(serving.filter(is_delivered))
    candidates = _filter_to_tick_days(writes, delivered)
    replaced = candidates.join(
        broadcast_if_small(delivered.select(*key_cols)), key_cols, "left_semi"
    )
    actions = replaced.select(*key_cols, F.lit("replaced").alias("action")).distinct()
    changed = delivered.join(actions, key_cols, "left").fillna({"action": "inserted"})
    unchanged = serving.filter(~is_delivered).withColumn("action", F.lit("kept"))
    return unchanged.unionByName(changed).select(*SERVING_COLUMNS, "action")


def _filter_to_tick_days(writes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Filter `writes` to the days present in `ticks`."""
    day = floor_to_multiple(F.unix_micros("ts"), _DAY_US)
    days = ticks.agg(F.collect_set(day)).first()[0]
    if not days:
        return writes.limit(0)
    # The range predicate enables Parquet page skipping; the list of days alone does not.
    start, end = (
        F.timestamp_micros(F.lit(bound)) for bound in (min(days), max(days) + _DAY_US)
    )
    return writes.filter((F.col("ts") >= start) & (F.col("ts") < end) & day.isin(days))


def _object_key() -> Column:
    """Build the archive key from the hour received, the symbol and the raw timestamp string."""
    received_at = F.col("received_at")
    path_pattern = "".join(
        f"'/{name}='{pattern}" for name, pattern in _FOLDER_PATTERNS.items()
    )
    raw_timestamp = F.nullif(JsonField.named("timestamp").string(), F.lit(""))
    return F.format_string(
        "raw%s/%s_%s.json",
        F.date_format(received_at, path_pattern),
        F.coalesce("symbol", F.lit(decoding.UNKNOWN_SYMBOL)),
        F.translate(F.coalesce(raw_timestamp, format_iso(received_at)), ":+.", "---"),
    )
