"""Exact ranks, lags and as-of lookups that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.segments import (
    SLOT_WIDTH,
    WindowFrame,
    Segments,
    max_aggregate,
    total,
)
from tickwright.sources.scratch import materialize

_SLOTS_PER_LOG_UNIT = 1000


def value_position(value: Column) -> Column:
    """Map `value` to a log-scale `Segments` position, with slots about 0.1% of the value wide."""
    return (
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _SLOTS_PER_LOG_UNIT)
        * SLOT_WIDTH
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Return the values at the given ascending ranks for each key.

    `value` must be a finite number; nulls are ignored. Each of `rank_fns` maps the key's value
    count to a 1-based rank, which is rounded up.
    """
    values_df = df.select(*keys, value.alias("value")).filter(
        F.col("value").isNotNull()
    )
    segments = Segments.plan(values_df, keys, ["value"], value_position(F.col("value")))
    if segments.crowded:
        counts_df = values_df.groupBy(*keys, "value").count()
    else:
        counts_df = values_df.withColumn("count", F.lit(1))
    ranked_df = segments.scan(
        segments.assign(counts_df),
        rank=total(F.col("count")),
        size=total(F.col("count"), WindowFrame.ALL),
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            F.min(
                F.when(F.col("rank") >= rank_fn(F.col("size")), F.col("value"))
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        )
    )


def with_global_rank(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based global row number by sorting each range partition and adding its offset."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The unpartitioned window only sees one row per shuffle partition.
    offsets_df = partitioned_df.groupBy("_range").agg(
        F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0)).alias(
            "_offset"
        )
    )
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col("_offset") + local_rank)
        .drop("_range", "_offset")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, value_col: str
) -> DataFrame:
    """Add `previous`, the lag of `value_col` per key, ordered by `time_col` and then `id_col`.

    `value_col` must be non-null, and `id_col` must hold unique integers.
    """

    def with_lag(input_df: DataFrame, segments: Segments, output_col: str) -> DataFrame:
        previous = F.lag(value_col).over(
            Window.partitionBy(*segments.partition).orderBy(time_col, id_col)
        )
        segmented_df = segments.assign(input_df, look_back=1)
        return (
            segmented_df.withColumn(output_col, previous)
            .filter("own")
            .drop("segment", "own")
        )

    time_segments = Segments.plan(df, keys, [time_col], F.unix_micros(time_col))
    if not time_segments.crowded:
        return with_lag(df, time_segments, "previous")

    # Too many rows share a timestamp, so segment each timestamp by ID as well. Only the first row
    # of a timestamp needs a value from outside it: the last row of the previous timestamp.
    id_segments = Segments.plan(df, [*keys, time_col], [id_col], F.col(id_col))
    timestamps_df = df.groupBy(*keys, time_col).agg(
        F.min(id_col).alias(id_col), F.max_by(value_col, id_col).alias(value_col)
    )
    return (
        with_lag(df, id_segments, "previous")
        .join(
            with_lag(timestamps_df, time_segments, "_earlier").select(
                id_col, "_earlier"
            ),
            id_col,
            "left",
        )
        .withColumn("previous", F.coalesce("previous", "_earlier"))
        .drop("_earlier")
    )


def max_as_of(
    events_df: DataFrame,
    probes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Return the maximum event value as of each distinct key and time in `probes_df`, inclusive.

    Events and probes are unioned into one timeline, so this costs a sort, not a Cartesian product.
    """
    probe_times_df = (
        probes_df.select(*keys, time_col).distinct().withColumn("is_probe", F.lit(True))
    )
    timeline_df = events_df.select(
        *keys, time_col, value_col, F.lit(False).alias("is_probe")
    ).unionByName(probe_times_df, allowMissingColumns=True)
    segments = Segments.plan(
        timeline_df, keys, [time_col, "is_probe"], F.unix_micros(time_col)
    )
    if segments.crowded:
        timeline_df = timeline_df.groupBy(*keys, time_col, "is_probe").agg(
            F.max(value_col).alias(value_col)
        )
    return (
        segments.scan(
            segments.assign(timeline_df), greatest=max_aggregate(F.col(value_col))
        )
        .filter("is_probe")
        .select(*keys, time_col, F.col("greatest").alias(value_col))
    )
