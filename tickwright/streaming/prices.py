"""Streaming jobs that maintain the price board, minute bars, indicators and technical reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import MINUTE_US, slot_start
from tickwright.operators.history import (
    get_latest_prices,
    get_latest_ticks,
    with_double_prices,
)
from tickwright.operators.indicator_table import (
    INDICATORS_LAYOUT,
    apply_load,
    read_indicators,
)
from tickwright.operators.market import bar_aggregates
from tickwright.operators.signals import with_report
from tickwright.sources.inputs import stream_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import TableSpec
from tickwright.streaming.runner import (
    ledger_spec,
    upsert_and_read_groups,
    run_foreach_batch,
)

PRICE_BOARD = TableSpec(
    "price_board",
    "symbol string, ts timestamp, seq bigint, price double, price_change double, pct_change double",
    key=("symbol",),
)
BAR_TICKS = ledger_spec(
    "bar_ticks",
    "symbol string, ts timestamp, seq bigint, price double, volume bigint, minute_start timestamp",
    time="minute_start",
    key=("symbol", "ts"),
    precedence=("seq",),
)
# If corrections invalidate all of a bar's ticks, the bar stays in the table with tick_count = 0.
MINUTE_BARS = TableSpec(
    "minute_bars",
    """symbol string, minute_start timestamp, open_price double, high_price double,
    low_price double, close_price double, tick_count bigint, volume bigint""",
    key=("symbol", "minute_start"),
)
# `history` holds the ticks used to compute the report and is the only state retained per symbol.
LIVE_REPORTS = TableSpec(
    "live_reports",
    """symbol string, data_points int, latest_price double, short_term string, long_term string,
    confidence int, rsi double, macd double, ma7 double, ma20 double, ma50 double,
    reasons array<string>, history array<struct<ts: timestamp, seq: bigint, price: double>>""",
    key=("symbol",),
)


def update_board(changed: DataFrame, output: str) -> None:
    """Upsert the rows changed by a micro-batch into the price board."""
    table = PRICE_BOARD.at(changed.sparkSession, output)
    table.upsert(changed)
    table.shrink()


def stream_live_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest price for each symbol. Spark's state store holds one row per symbol."""
    output = output or new_scratch_folder(spark, "stream_live_prices")
    latest_prices = get_latest_prices(stream_input(spark, data_dir, "ticks"))
    run_foreach_batch(latest_prices, update_board, output, PRICE_BOARD.name, interval)
    return PRICE_BOARD.at(spark, output).read()


def update_minute_bars(writes: DataFrame, output: str) -> None:
    """Recompute the bars affected by a micro-batch from the latest version of each tick."""
    spark = writes.sparkSession
    writes_with_minute = writes.withColumn("minute_start", slot_start("ts", MINUTE_US))
    ticks = upsert_and_read_groups(
        BAR_TICKS.at(spark, output), writes_with_minute, *MINUTE_BARS.key
    )
    MINUTE_BARS.at(spark, output).upsert(
        ticks.groupBy(*MINUTE_BARS.key).agg(*bar_aggregates())
    )


def stream_minute_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one-minute OHLCV bars, updating them for late ticks and corrections."""
    output = output or new_scratch_folder(spark, "stream_minute_bars")
    writes = stream_input(spark, data_dir, "ticks").select(
        "symbol", "ts", "seq", "price", "volume"
    )
    run_foreach_batch(writes, update_minute_bars, output, MINUTE_BARS.name, interval)
    return MINUTE_BARS.at(spark, output).read().filter(F.col("tick_count") > 0)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain all indicators for each tick, recomputing the values that follow a late tick."""
    output = output or new_scratch_folder(spark, "stream_indicators")
    writes = stream_input(spark, data_dir, "ticks").select(
        "symbol", "ts", "seq", "price"
    )
    run_foreach_batch(writes, apply_load, output, INDICATORS_LAYOUT.name, interval)
    return read_indicators(spark, output)


def update_reports(writes: DataFrame, output: str) -> None:
    """Refresh the reports for the symbols in a micro-batch.

    The union of the stored history and the micro-batch always contains the latest ticks seen
    so far, regardless of arrival order.
    """
    table = LIVE_REPORTS.at(writes.sparkSession, output)
    ticks = with_double_prices(writes)
    if table.exists():
        existing_reports = table.read(matching=ticks.select("symbol"))
        ticks = ticks.unionByName(
            materialize(existing_reports.select("symbol", F.inline("history")))
        )
    history = F.sort_array(F.collect_list(F.struct("ts", "seq", "price")))
    histories = get_latest_ticks(ticks).groupBy("symbol").agg(history.alias("history"))
    table.upsert(with_report(histories.withColumn("prices", F.col("history.price"))))
    table.shrink()


def stream_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an up-to-date technical report for each symbol."""
    output = output or new_scratch_folder(spark, "stream_report")
    writes = stream_input(spark, data_dir, "ticks").select(
        "symbol", "ts", "seq", "price"
    )
    run_foreach_batch(writes, update_reports, output, LIVE_REPORTS.name, interval)
    return LIVE_REPORTS.at(spark, output).read().drop("history")
