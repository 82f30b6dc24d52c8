"""Streaming job that computes the publisher's price changes from incoming quotes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small
from tickwright.functions.clock import MINUTE_US, slot_start
from tickwright.functions.moves import is_anomaly
from tickwright.operators.publishing import (
    SERIES_KEY,
    get_accepted_quotes,
    validate_quotes,
    with_price_changes,
)
from tickwright.sources.inputs import read_input, stream_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import TableSpec, Table
from tickwright.streaming.runner import (
    ledger_spec,
    lookup_ledger_rows,
    run_foreach_batch,
    with_hour_partition,
)

TICK_CHANGES = ledger_spec(
    "tick_changes",
    """quote_id bigint, session_id bigint, symbol string, ts timestamp, price double,
    price_change double, pct_change double, anomaly boolean, minute timestamp""",
    time="minute",
    key=("quote_id",),
)
# The last quote of each series, which is the only state needed for in-order quotes. `minutes`
# indexes the minutes that contain ticks and is used to find the ticks adjacent to a late quote.
SERIES_ENDS = TableSpec(
    "series_ends",
    """session_id bigint, symbol string, minutes array<timestamp>,
    last struct<ts: timestamp, quote_id: bigint, price: double>""",
    key=SERIES_KEY,
    sort_by=SERIES_KEY,
)

_SERIES_COLUMNS = (*SERIES_KEY, "start_price")
_QUOTE_COLUMNS = ("ts", "quote_id", "price")


def update_changes(quotes: DataFrame, output: str, instruments: DataFrame) -> None:
    """Upsert a micro-batch of quotes as ticks and recompute the ticks that follow a late quote."""
    ticks_table, state_table = (
        spec.at(quotes.sparkSession, output) for spec in (TICK_CHANGES, SERIES_ENDS)
    )
    minute = slot_start("ts", MINUTE_US)
    quote_struct = F.struct(*_QUOTE_COLUMNS)
    series = get_accepted_quotes(validate_quotes(quotes, instruments)).select(
        *_SERIES_COLUMNS, *_QUOTE_COLUMNS
    )
    series = materialize(series.withColumn("settled", F.lit(False)))
    affected_minutes = series.groupBy(*_SERIES_COLUMNS, minute.alias("minute")).agg(
        F.min(quote_struct).alias("earliest"), F.max(quote_struct).alias("latest")
    )
    series_state = affected_minutes.select(
        *SERIES_KEY, F.array("minute"), "latest"
    ).toDF(*state_table.schema.names)
    if state_table.exists():
        existing_state = materialize(
            state_table.read(matching=series.select(*SERIES_KEY))
        )
        series_state = series_state.union(existing_state)
        series = materialize(
            series.unionByName(
                _read_context_ticks(
                    ticks_table, affected_minutes.join(existing_state, list(SERIES_KEY))
                )
            )
            .groupBy(*_SERIES_COLUMNS, *_QUOTE_COLUMNS)
            .agg(F.min("settled").alias("settled"))
        )
    ticks = with_price_changes(series).filter(~F.col("settled"))
    ticks_table.upsert(
        with_hour_partition(
            ticks_table, ticks.withColumns({"anomaly": is_anomaly(), "minute": minute})
        )
    )
    minutes = F.array_distinct(F.flatten(F.collect_list("minutes"))).alias("minutes")
    state_table.upsert(
        series_state.groupBy(*SERIES_KEY).agg(minutes, F.max("last").alias("last"))
    )
    state_table.shrink()


def stream_tick_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Convert streaming quotes to ticks with the change from the previous price."""
    output = output or new_scratch_folder(spark, "stream_tick_changes")
    batch_fn = partial(
        update_changes, instruments=read_input(spark, data_dir, "instruments")
    )
    quotes = stream_input(spark, data_dir, "feed_quotes").drop("volume", "send_status")
    run_foreach_batch(quotes, batch_fn, output, TICK_CHANGES.name, interval)
    return TICK_CHANGES.at(spark, output).read().drop("minute", "hour")


def _read_context_ticks(table: Table, affected_minutes: DataFrame) -> DataFrame:
    """Read the stored ticks that may need recomputing and their predecessors (marked `settled`).

    Returns the last tick of each series and, for late quotes only, the ticks in the same minute
    and in the nearest non-empty minutes before and after it.
    """
    minute = F.col("minute")
    prev_minute = F.array_max(F.filter("minutes", lambda m: m < minute))
    next_minute = F.array_min(F.filter("minutes", lambda m: m > minute))
    lookup_minutes = broadcast_if_small(
        affected_minutes.filter(F.col("earliest") <= F.col("last"))
        .select(
            *_SERIES_COLUMNS,
            F.posexplode(F.array(prev_minute, minute, next_minute)).alias(
                "side", "minute"
            ),
        )
        .filter(minute.isNotNull())
        .groupBy(*_SERIES_COLUMNS, "minute")
        .agg((F.max("side") == 0).alias("settled"))
    )
    join_keys = [*SERIES_KEY, "minute"]
    adjacent_ticks = lookup_ledger_rows(table, lookup_minutes.select(join_keys)).join(
        lookup_minutes, join_keys
    )
    last_ticks = affected_minutes.select(
        *_SERIES_COLUMNS, "last.*", F.lit(True).alias("settled")
    )
    return last_ticks.unionByName(adjacent_ticks.select(last_ticks.columns))
