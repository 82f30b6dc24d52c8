"""Symbol similarity: return correlations, co-movement groups and price pattern matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.components import connected_components
from tickwright.distributed.neighbours import nearest_neighbours
from tickwright.distributed.skew import salted_join
from tickwright.functions.clock import HOUR_US, SECOND_US, slot_start
from tickwright.functions.numeric import (
    scaled_covariance,
    from_units,
    to_pct_units,
    to_wide_decimal,
)
from tickwright.operators.history import deduplicate_ticks, get_recent_prices
from tickwright.operators.watchlists import join_on_symbol, get_distinct_members
from tickwright.sources.scratch import materialize

SLOT_SECONDS = 10
MIN_SHARED_SLOTS = 10
LINK_CORRELATION = 0.5
PATTERN_LENGTH = 20
NEIGHBOURS = 5

_MEMBERS_PER_TILE = 256


def watchlist_correlations(watchlists: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute the correlation of ten-second returns for symbol pairs that share a watchlist."""
    slot_returns = materialize(
        deduplicate_ticks(writes)
        .filter(F.col("pct_change").isNotNull())
        .groupBy("symbol", slot_start("ts", SLOT_SECONDS * SECOND_US).alias("slot"))
        .agg(F.sum(to_pct_units(F.col("pct_change"))).alias("move"))
    )
    hourly_buckets = materialize(
        slot_returns.groupBy("symbol", slot_start("slot", HOUR_US).alias("hour")).agg(
            F.collect_list(F.struct("slot", F.col("move").alias("own_move"))).alias(
                "moves"
            ),
            F.count("*").alias("slots"),
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
        )
    )
    pairs = materialize(
        _find_overlapping_pairs(watchlists, hourly_buckets.drop("moves"))
    )
    # Explode the less active symbol's slots and join each to the partner's matching slot.
    # Including the slot in the join key spreads a hot partner's rows across partitions.
    is_ordered = F.col("symbol") < F.col("partner")
    paired_returns = (
        salted_join(pairs, hourly_buckets, ["symbol", "hour"], spread_by=["partner"])
        .select("symbol", "partner", "shared_lists", F.inline("moves"))
        .join(slot_returns.withColumnRenamed("symbol", "partner"), ["partner", "slot"])
        .select(
            F.least("symbol", "partner").alias("symbol_a"),
            F.greatest("symbol", "partner").alias("symbol_b"),
            F.when(is_ordered, F.col("own_move")).otherwise(F.col("move")).alias("a"),
            F.when(is_ordered, F.col("move")).otherwise(F.col("own_move")).alias("b"),
            "shared_lists",
        )
    )

    def scaled_cov(x: str, y: str) -> Column:
        return scaled_covariance(
            F.count("*"),
            F.sum(x),
            F.sum(y),
            F.sum(to_wide_decimal(F.col(x)) * to_wide_decimal(F.col(y))),
        )

    correlation = F.try_divide(
        scaled_cov("a", "b"), F.sqrt(scaled_cov("a", "a") * scaled_cov("b", "b"))
    )
    return (
        paired_returns.groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("slots"),
            from_units(correlation * 10**6, 10**6).alias("correlation"),
            F.max("shared_lists").alias("shared_lists"),
        )
        .filter((F.col("slots") >= MIN_SHARED_SLOTS) & F.col("correlation").isNotNull())
    )


def comovement_groups(
    correlations: DataFrame, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Return each symbol's connected component, using correlations >= `threshold` as edges."""
    edges = materialize(correlations.filter(F.col("correlation") >= threshold))
    groups = connected_components(edges, "symbol_a", "symbol_b").toDF(
        "symbol", "group_symbol"
    )
    group_sizes = groups.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    degrees = (
        edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("links"))
    )
    return (
        salted_join(groups, group_sizes, ["group_symbol"], spread_by=["symbol"])
        .join(degrees, "symbol")
        .select("symbol", "group_symbol", "group_size", "links")
    )


def price_patterns(writes: DataFrame, length: int = PATTERN_LENGTH) -> DataFrame:
    """Return each symbol's latest `length` prices as z-scores, skipping short or flat series."""
    prices = F.col("prices")

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value) / length

    return (
        get_recent_prices(writes, length)
        .filter(
            (F.size(prices) == length) & (F.array_min(prices) < F.array_max(prices))
        )
        .withColumn("mean", mean(prices))
        .withColumn("centred", F.transform(prices, lambda price: price - F.col("mean")))
        .withColumn("scale", F.sqrt(mean(F.transform("centred", lambda x: x * x))))
        .select(
            "symbol",
            F.transform("centred", lambda x: x / F.col("scale")).alias("pattern"),
        )
    )


def similar_patterns(
    writes: DataFrame, num_neighbours: int = NEIGHBOURS, length: int = PATTERN_LENGTH
) -> DataFrame:
    """Find each symbol's nearest neighbours by recent normalised price pattern."""
    patterns = price_patterns(writes, length).toDF("id", "vector")
    return nearest_neighbours(patterns, num_neighbours).withColumnRenamed(
        "id", "symbol"
    )


def _find_overlapping_pairs(
    watchlists: DataFrame, hourly_buckets: DataFrame
) -> DataFrame:
    """Return one row per watchlist pair and `hour` in which their active time ranges overlap."""
    slot_counts = hourly_buckets.groupBy("symbol").agg(F.sum("slots").alias("slots"))
    pairs = _build_watchlist_pairs(
        watchlists, slot_counts.filter(F.col("slots") >= MIN_SHARED_SLOTS)
    )
    pair_hours = salted_join(
        materialize(pairs), hourly_buckets, ["symbol"], spread_by=["partner"]
    )
    partner_hours = hourly_buckets.select("symbol", "hour", "first", "last").toDF(
        "partner", "hour", "from", "to"
    )
    return (
        salted_join(
            materialize(pair_hours),
            partner_hours,
            ["partner", "hour"],
            spread_by=["symbol"],
        )
        .filter((F.col("first") <= F.col("to")) & (F.col("from") <= F.col("last")))
        .select("symbol", "partner", "hour", "shared_lists")
    )


def _build_watchlist_pairs(watchlists: DataFrame, slot_counts: DataFrame) -> DataFrame:
    """Return distinct pairs of active symbols that share a watchlist, less active symbol first.

    Large watchlists are hashed into tiles to distribute the self-join across tasks.
    """
    num_tiles = F.ceil(F.col("list_size") / _MEMBERS_PER_TILE)
    sort_key = F.struct("slots", "symbol")
    active_members = materialize(
        join_on_symbol(get_distinct_members(watchlists), slot_counts)
    )
    tiled_members = active_members.withColumn(
        "tile", F.pmod(F.xxhash64("symbol"), num_tiles)
    )
    replicated_members = active_members.select(
        "watchlist_id",
        sort_key.alias("other"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
    )
    return (
        tiled_members.join(replicated_members, ["watchlist_id", "tile"])
        .filter(sort_key < F.col("other"))
        .groupBy("symbol", F.col("other.symbol").alias("partner"))
        .agg(F.count("*").alias("shared_lists"))
    )
