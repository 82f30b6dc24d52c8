"""Deduplicate the write log and select the latest ticks per symbol.

The operators take `writes`: rows with symbol, ts, price and, where needed, price_change,
pct_change and volume. If there is a seq column, a tick may have several versions and the one with
the highest seq is current. Otherwise, each tick must have exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.segments import WindowFrame, Segments, total
from tickwright.distributed.skew import (
    broadcast_if_small,
    find_skewed_keys,
    get_max_group_rows,
)

HISTORY_LENGTH = 100

_MEASURES = ("price", "price_change", "pct_change")


def with_double_prices(writes: DataFrame) -> DataFrame:
    """Cast price and change columns to double, which holds their twelve digits without loss."""
    measure_columns = (name for name in _MEASURES if name in writes.columns)
    return writes.withColumns(
        {name: F.col(name).cast("double") for name in measure_columns}
    )


def deduplicate_ticks(writes: DataFrame) -> DataFrame:
    """Keep the latest write per symbol and ts, using partial aggregation before the shuffle."""
    writes = with_double_prices(writes)
    if "seq" not in writes.columns:
        return writes
    value_columns = (name for name in writes.columns if name not in ("symbol", "ts"))
    return writes.groupBy("symbol", "ts").agg(
        *(F.max_by(name, "seq").alias(name) for name in value_columns)
    )


def segment_ticks(
    writes: DataFrame, segments: Segments, look_back: int = 0
) -> DataFrame:
    """Deduplicate ticks and assign them to `segments`.

    Superseded writes are dropped using the sort that downstream windows already need. This avoids
    the shuffle in `deduplicate_ticks` unless a segment has too many duplicates.
    """
    writes = (
        deduplicate_ticks(writes) if segments.crowded else with_double_prices(writes)
    )
    segmented = segments.assign(writes, look_back)
    return _drop_superseded(segmented, segments.partition, F.asc("ts"))


def get_latest_ticks(writes: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return each symbol's latest `limit` deduplicated ticks, with `age` (0 for the latest)."""
    if limit < 1:
        raise ValueError(f"the history length must be at least 1, not {limit}")
    select_top_n = (
        _top_n_segmented
        if limit > get_max_group_rows(writes.sparkSession)
        else _top_n_single_window
    )
    return select_top_n(writes.withColumn("depth", F.lit(limit))).drop("depth")


def get_latest_ticks_by_depth(writes: DataFrame, depths: DataFrame) -> DataFrame:
    """Like `get_latest_ticks`, but only for the symbols in `depths`, each limited to its `depth`.

    Symbols with a very large depth are processed separately so they don't slow down the others.
    """
    depths = broadcast_if_small(depths)
    exceeds_group_limit = F.col("depth") > get_max_group_rows(writes.sparkSession)
    ticks = _top_n_single_window(
        writes.join(depths.filter(~exceeds_group_limit), "symbol")
    )
    if depths.filter(exceeds_group_limit).isEmpty():
        return ticks
    return ticks.unionByName(
        _top_n_segmented(writes.join(depths.filter(exceeds_group_limit), "symbol"))
    )


def history_tail(writes: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return each symbol's latest `limit` ticks, numbered by `pos` from the oldest."""
    tick_count = F.count("*").over(Window.partitionBy("symbol"))
    pos = (tick_count - F.col("age")).cast("int")
    return get_latest_ticks(writes, limit).select(
        "symbol", "ts", pos.alias("pos"), "price", "pct_change", "volume"
    )


def collect_price_arrays(ticks: DataFrame) -> DataFrame:
    """Collect each symbol's `prices`, oldest first. `ticks` must have few rows per symbol."""
    sorted_ticks = F.sort_array(F.collect_list(F.struct("ts", "price")))
    return ticks.groupBy("symbol").agg(sorted_ticks["price"].alias("prices"))


def get_recent_prices(writes: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return one row per symbol with its latest `limit` `prices`, oldest first."""
    return collect_price_arrays(get_latest_ticks(writes, limit))


def get_latest_prices(writes: DataFrame) -> DataFrame:
    """Return each symbol's latest tick, with null changes as 0. Supports streaming DataFrames."""
    order_columns = [name for name in ("ts", "seq") if name in writes.columns]
    return (
        with_double_prices(writes)
        .groupBy("symbol")
        .agg(F.max(F.struct(*order_columns, *_MEASURES)).alias("newest"))
        .select("symbol", "newest.*")
        .fillna({"price_change": 0.0, "pct_change": 0.0})
    )


def paginate_ticks(writes: DataFrame, size: int, *value_columns: str) -> DataFrame:
    """Split each symbol's history into pages of at most `size` consecutive ticks.

    `ticks` is an array of ts and `value_columns` in time order. The page itself begins at
    `starts_at` and is preceded by a lookback of at least `size` earlier ticks, or all available
    ticks if there are fewer.
    """
    segments = Segments.by_time(writes)
    page = F.floor((F.row_number().over(segments.window) - 1) / size)
    previous_page = F.lag("ticks").over(
        Window.partitionBy(*segments.partition).orderBy("page")
    )
    return (
        segment_ticks(writes, segments, look_back=size)
        .withColumn("page", page)
        .groupBy(*segments.partition, "page")
        .agg(
            F.min(F.when(F.col("own"), F.col("ts"))).alias("starts_at"),
            F.sort_array(F.collect_list(F.struct("ts", *value_columns))).alias("ticks"),
        )
        .withColumn("ticks", F.concat(F.coalesce(previous_page, F.array()), "ticks"))
        .filter(F.col("starts_at").isNotNull())
        .select("symbol", "starts_at", "ticks")
    )


def _top_n_single_window(writes: DataFrame) -> DataFrame:
    ticks = _drop_superseded(_prune_hot_symbols(writes), ("symbol",), F.desc("ts"))
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    return ticks.withColumn("age", F.row_number().over(recency_window) - 1).filter(
        "age < depth"
    )


def _top_n_segmented(writes: DataFrame) -> DataFrame:
    segments = Segments.by_time(writes)
    ticks = segments.scan(
        segment_ticks(writes, segments), age=total(F.lit(1), WindowFrame.LATER)
    )
    return ticks.fillna({"age": 0}).filter("age < depth").drop("segment", "own")


def _drop_superseded(
    writes: DataFrame, partition: tuple[str, ...], by_time: Column
) -> DataFrame:
    if "seq" not in writes.columns:
        return writes
    next_ts = F.lead("ts").over(Window.partitionBy(*partition).orderBy(by_time, "seq"))
    is_latest_version = ~next_ts.eqNullSafe(F.col("ts"))
    return (
        writes.withColumn("_in_force", is_latest_version)
        .filter("_in_force")
        .drop("_in_force")
    )


def _prune_hot_symbols(writes: DataFrame) -> DataFrame:
    """Drop writes that cannot be among a hot symbol's latest ticks, before any shuffle.

    A hot symbol's ticks are hashed into `depth` buckets, and the cutoff is the minimum of the
    buckets' latest timestamps. Those timestamps are distinct, so at least `depth` ticks pass the
    cutoff, and typically only a few times that many. If any bucket is empty, the symbol has few
    distinct ticks and all are kept.
    """
    writes = with_double_prices(writes)
    hot_symbols = find_skewed_keys(writes, ["symbol"])
    if hot_symbols is None:
        return writes
    all_buckets_populated = F.count("*") == F.max("depth")
    cutoff = F.when(all_buckets_populated, F.min("newest")).otherwise(F.min("oldest"))
    cutoffs = (
        writes.join(F.broadcast(hot_symbols), "symbol", "left_semi")
        .groupBy("symbol", "depth", F.pmod(F.xxhash64("ts"), F.col("depth")))
        .agg(F.max("ts").alias("newest"), F.min("ts").alias("oldest"))
        .groupBy("symbol")
        .agg(cutoff.alias("cutoff"))
    )
    recent_hot_writes = writes.join(F.broadcast(cutoffs), "symbol").filter(
        F.col("ts") >= F.col("cutoff")
    )
    other_writes = writes.join(F.broadcast(hot_symbols), "symbol", "left_anti")
    return other_writes.unionByName(deduplicate_ticks(recent_hot_writes.drop("cutoff")))
