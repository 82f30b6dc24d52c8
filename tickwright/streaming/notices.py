"""Streaming jobs that build watchlist anomaly digests and flag calls made just after an anomaly."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small, salted_join
from tickwright.functions.clock import MINUTE_US, add_micros, slot_start
from tickwright.functions.moves import is_anomaly
from tickwright.operators.calls import with_named_symbol
from tickwright.operators.history import with_double_prices
from tickwright.operators.watchlists import get_distinct_members
from tickwright.sources.inputs import read_input, stream_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import TableSpec
from tickwright.streaming.runner import (
    ledger_spec,
    upsert_and_read_groups,
    run_foreach_batch,
)

MATCH_PERIOD_US = MINUTE_US

TICK_ALERTS = ledger_spec(
    "tick_alerts",
    "symbol string, ts timestamp, size double, minute timestamp",
    time="minute",
    key=("symbol", "ts"),
    precedence=("size",),
)
# Alerts per symbol and day: per-minute counts, the daily total and the largest alert (`top`).
SYMBOL_ALERTS = TableSpec(
    "symbol_alerts",
    """symbol string, trade_day date, minutes array<struct<minute: timestamp, alerts: bigint>>,
    alerts bigint, top struct<minus_size: double, ts: timestamp, symbol: string>""",
    key=("symbol", "trade_day"),
    partition_by=("trade_day",),
    sort_by=("symbol",),
)
DIGESTS = TableSpec(
    "watchlist_digests",
    """watchlist_id bigint, trade_day date, alerts bigint, symbol_count bigint,
    top_symbol string, top_ts timestamp, top_size double""",
    key=("watchlist_id", "trade_day"),
)
# Union of calls and anomalous writes; `id` is the call's call_id or the write's seq.
TIMELINE = ledger_spec(
    "calls_and_anomalies",
    """is_call boolean, id bigint, symbol string, ts timestamp, price double, pct_change double,
    period timestamp""",
    time="period",
    key=("is_call", "id", "period"),
)
FLAGGED_CALLS = TableSpec(
    "flagged_calls",
    """call_id bigint, seq bigint, symbol string, called_at timestamp, ts timestamp, price double,
    pct_change double""",
    key=("call_id", "seq"),
)


def update_digests(anomalies: DataFrame, output: str, watchlists: DataFrame) -> None:
    """Recompute digests for the watchlists and days affected by a micro-batch of anomalies."""
    spark = anomalies.sparkSession
    symbol_day_key = list(SYMBOL_ALERTS.key)
    affected_symbol_days = broadcast_if_small(
        _update_alert_counts(anomalies, output).select(symbol_day_key).distinct()
    )
    members = get_distinct_members(watchlists)
    affected_digests = (
        members.join(affected_symbol_days, "symbol").select(*DIGESTS.key).distinct()
    )
    members = materialize(
        members.join(broadcast_if_small(affected_digests), "watchlist_id")
    )
    # Alerts are pre-aggregated per symbol before the join fans them out to many watchlists.
    totals = SYMBOL_ALERTS.at(spark, output).read(
        matching=members.select(symbol_day_key)
    )
    DIGESTS.at(spark, output).upsert(
        salted_join(members, totals, symbol_day_key, spread_by=["watchlist_id"])
        .groupBy(*DIGESTS.key)
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("symbol_count"),
            F.min("top")["symbol"].alias("top_symbol"),
            F.min("top")["ts"].alias("top_ts"),
            (-F.min("top")["minus_size"]).alias("top_size"),
        )
    )


def _update_alert_counts(anomalies: DataFrame, output: str) -> DataFrame:
    """Update `SYMBOL_ALERTS` and return the recomputed aggregates for the affected minutes."""
    spark = anomalies.sparkSession
    symbol_day_key = list(SYMBOL_ALERTS.key)
    totals_table = SYMBOL_ALERTS.at(spark, output)
    minute = slot_start("ts", MINUTE_US)
    new_alerts = anomalies.withColumns({"size": F.abs("pct_change"), "minute": minute})
    sort_key = F.struct((-F.col("size")).alias("minus_size"), "ts", "symbol")
    updated_counts = materialize(
        upsert_and_read_groups(
            TICK_ALERTS.at(spark, output), new_alerts, "symbol", "minute"
        )
        .groupBy("symbol", F.to_date("minute").alias("trade_day"), "minute")
        .agg(F.count("*").alias("alerts"), F.min(sort_key).alias("top"))
    )
    existing_counts = totals_table.read(
        matching=updated_counts.select(symbol_day_key)
    ).select(*symbol_day_key, F.inline("minutes"), "top")
    # Alerts are never retracted, so the highest count and largest alert are the current values.
    top_alert = F.min("top").alias("top")
    minute_counts = F.collect_list(F.struct("minute", "alerts")).alias("minutes")
    totals_table.upsert(
        updated_counts.unionByName(existing_counts)
        .groupBy(*symbol_day_key, "minute")
        .agg(F.max("alerts").alias("alerts"), top_alert)
        .groupBy(symbol_day_key)
        .agg(minute_counts, F.sum("alerts").alias("alerts"), top_alert)
    )
    return updated_counts


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a daily anomaly digest for each watchlist."""
    output = output or new_scratch_folder(spark, "stream_watchlist_alerts")
    batch_fn = partial(
        update_digests, watchlists=read_input(spark, data_dir, "watchlists")
    )
    writes = stream_input(spark, data_dir, "ticks").select("symbol", "ts", "pct_change")
    run_foreach_batch(
        writes.filter(is_anomaly()), batch_fn, output, DIGESTS.name, interval
    )
    return DIGESTS.at(spark, output).read()


def to_timeline(calls: DataFrame, writes: DataFrame) -> DataFrame:
    """Union calls that have a symbol with anomalous writes as `TIMELINE` rows.

    Each call is emitted for its own period and the previous one, so it shares a join key with
    every write it can match. Supports both batch and streaming DataFrames.
    """
    period = slot_start("ts", MATCH_PERIOD_US)
    call_events = (
        with_named_symbol(calls)
        .filter(F.col("symbol").isNotNull())
        .select(F.col("call_id").alias("id"), "symbol", F.col("called_at").alias("ts"))
        .withColumn(
            "period", F.explode(F.array(period, add_micros(period, -MATCH_PERIOD_US)))
        )
        .withColumn("is_call", F.lit(True))
    )
    anomaly_events = (
        with_double_prices(writes)
        .filter(is_anomaly())
        .select(F.col("seq").alias("id"), "symbol", "ts", "price", "pct_change")
        .withColumns({"period": period, "is_call": F.lit(False)})
    )
    return anomaly_events.unionByName(call_events, allowMissingColumns=True)


def update_flagged_calls(events: DataFrame, output: str) -> None:
    """Recompute call-to-anomaly matches for the periods affected by a micro-batch of events."""
    spark = events.sparkSession
    join_keys = ["symbol", "period"]
    timeline = materialize(
        upsert_and_read_groups(
            TIMELINE.at(spark, output), events.distinct(), *join_keys
        )
    )
    calls = timeline.filter("is_call").select(
        F.col("id").alias("call_id"), "symbol", "period", F.col("ts").alias("called_at")
    )
    anomalies = timeline.filter(~F.col("is_call")).withColumnRenamed("id", "seq")
    pair_count = F.count_if("is_call") * F.greatest(
        F.count_if(~F.col("is_call")), F.lit(1)
    )
    candidate_pairs = salted_join(
        calls,
        anomalies,
        join_keys,
        spread_by=["call_id"],
        weigh=timeline,
        load=pair_count,
    )
    called_at = F.col("called_at")
    FLAGGED_CALLS.at(spark, output).upsert(
        candidate_pairs.filter(
            F.col("ts").between(add_micros(called_at, -MATCH_PERIOD_US), called_at)
        )
    )


def stream_calls_after_anomaly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag advisor calls made within one minute after a price anomaly for the same symbol."""
    output = output or new_scratch_folder(spark, "stream_calls_after_anomaly")
    events = to_timeline(
        stream_input(spark, data_dir, "tool_calls"),
        stream_input(spark, data_dir, "ticks"),
    )
    run_foreach_batch(
        events, update_flagged_calls, output, FLAGGED_CALLS.name, interval
    )
    return FLAGGED_CALLS.at(spark, output).read()
