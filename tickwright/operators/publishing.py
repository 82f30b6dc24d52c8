"""Publisher-side transformations from raw quotes to tick records and session statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.ordering import with_previous
from tickwright.distributed.skew import dimension_join
from tickwright.functions.clock import MINUTE_US, SECOND_US, format_iso
from tickwright.functions.moves import is_anomaly
from tickwright.functions.numeric import (
    CENTS,
    from_units,
    is_finite,
    nearest_cents,
    price_difference,
    rounded_percent_change,
)

PRICE_FLOOR = 1.0
DEFAULT_SOURCE = "simulator"
SEND_OK = 200
SHARDS = 8
PLANNED_SESSION_S = 1800
PROGRESS_INTERVAL_S = 10

TICK_COLUMNS = (
    *(
        "quote_id",
        "session_id",
        "symbol",
        "name",
        "price",
        "price_change",
        "pct_change",
    ),
    *("volume", "ts", "tick_date", "tick_hour", "tick_minute", "source"),
)
SERIES_KEY = ("session_id", "symbol")
_COUNTS = ("sent", "errors", "anomalies")


def validate_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Deduplicate quotes and add `start_price`, `price` and a rejection `reason` (null if valid)."""
    joined = dimension_join(
        quotes.distinct(),
        instruments.select("symbol", F.col("start_price").cast("double")),
        ["symbol"],
        spread_by=["quote_id"],
        how="left",
        weigh=quotes,
    )
    raw_price = F.col("raw_price")
    return joined.withColumnRenamed("quoted_at", "ts").withColumns(
        {
            "price": F.greatest(nearest_cents(raw_price) / CENTS, F.lit(PRICE_FLOOR)),
            "reason": (
                F.when(raw_price.isNull(), "missing_price")
                .when(~is_finite(raw_price), "non_finite_price")
                .when(F.col("start_price").isNull(), "unlisted_symbol")
            ),
        }
    )


def get_accepted_quotes(validated: DataFrame) -> DataFrame:
    """Return the quotes that passed validation and will become ticks."""
    return validated.filter(F.col("reason").isNull()).drop("reason", "raw_price")


def get_rejected_quotes(validated: DataFrame) -> DataFrame:
    """Return the quotes that failed validation."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "quote_id",
        *SERIES_KEY,
        F.col("ts").alias("quoted_at"),
        "raw_price",
        "volume",
        "reason",
    )


def with_price_changes(quotes: DataFrame) -> DataFrame:
    """Add each accepted quote's price change from the previous quote for its session and symbol.

    The first quote is compared with `start_price`. `quotes` is read repeatedly, so materialize it
    first.
    """
    previous_price = F.coalesce("previous", "start_price")
    price = F.col("price")
    return (
        with_previous(quotes, SERIES_KEY, "ts", "quote_id", "price")
        .withColumn("price_change", price_difference(previous_price, price))
        .withColumn("pct_change", rounded_percent_change(previous_price, price))
        .drop("previous", "start_price")
    )


def enrich_ticks(
    ticks: DataFrame, sessions: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Enrich ticks with the session source, the company name and the date and time columns."""
    with_source = _with_session(ticks, sessions.select("session_id", "source"), "left")
    names = instruments.select("symbol", "name")
    return (
        dimension_join(
            with_source,
            names,
            ["symbol"],
            spread_by=["quote_id"],
            how="left",
            weigh=ticks,
        )
        .fillna({"source": DEFAULT_SOURCE})
        .withColumns(
            {
                "tick_date": F.date_format("ts", "yyyy-MM-dd"),
                "tick_hour": F.date_format("ts", "HH"),
                "tick_minute": F.date_format("ts", "mm"),
            }
        )
        .select(*TICK_COLUMNS)
    )


def to_keyed_records(ticks: DataFrame, num_shards: int) -> DataFrame:
    """Serialize enriched ticks as broker messages, with the symbol as `key` and JSON as `value`.

    All records for a symbol go to the same `shard`.
    """
    record = F.struct(
        *("symbol", "name", "price", "price_change", "pct_change", "volume"),
        format_iso(F.col("ts")).alias("timestamp"),
        F.col("tick_date").alias("date"),
        F.col("tick_hour").alias("hour"),
        F.col("tick_minute").alias("minute"),
        "source",
    )
    return ticks.select(
        F.col("symbol").alias("key"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("value"),
        "ts",
        "quote_id",
        F.pmod(F.hash("symbol"), F.lit(num_shards)).alias("shard"),
    )


def filter_sent_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that were sent successfully."""
    return ticks.filter(_is_sent())


def session_alerts(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one alert for each anomalous tick sent by a known session."""
    alerts = filter_sent_ticks(ticks).filter(is_anomaly())
    return _with_session(alerts, sessions.select("session_id")).select(
        "session_id", "quote_id", "symbol", "ts", "pct_change", "price"
    )


def session_summaries(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's duration and its counts of sent ticks, failed sends and anomalies."""
    duration_us = F.unix_micros("stopped_at") - F.unix_micros("started_at")
    minutes = from_units(duration_us / (MINUTE_US // 10), 10)
    return (
        sessions.join(
            ticks.groupBy("session_id").agg(*_send_counts()), "session_id", "left"
        )
        .select("session_id", minutes.alias("duration_minutes"), *_COUNTS)
        .fillna(0, list(_COUNTS))
    )


def session_progress(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's running counts at the end of every non-empty reporting interval."""
    elapsed_us = F.greatest(F.unix_micros("ts") - F.unix_micros("started_at"), F.lit(0))
    elapsed_s = (
        F.floor(elapsed_us / (PROGRESS_INTERVAL_S * SECOND_US)) + 1
    ) * PROGRESS_INTERVAL_S
    remaining_s = F.greatest(PLANNED_SESSION_S - F.col("elapsed_s"), F.lit(0))
    # Each window partition has one row per interval, regardless of the session's tick count.
    running_window = Window.partitionBy("session_id").orderBy("elapsed_s")
    return (
        _with_session(ticks, sessions.select("session_id", "started_at"))
        .groupBy("session_id", elapsed_s.alias("elapsed_s"))
        .agg(*_send_counts())
        .withColumns({name: F.sum(name).over(running_window) for name in _COUNTS})
        .withColumn("remaining_s", remaining_s)
    )


def _with_session(
    ticks: DataFrame, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    return dimension_join(
        ticks, sessions, ["session_id"], spread_by=["quote_id"], how=how
    )


def _is_sent() -> Column:
    return F.col("send_status").eqNullSafe(SEND_OK)


def _send_counts() -> list[Column]:
    return [
        F.count_if(_is_sent()).alias("sent"),
        F.count_if(~_is_sent()).alias("errors"),
        F.count_if(_is_sent() & is_anomaly()).alias("anomalies"),
    ]
