"""Window functions over series that are too long for one task.

A window partitioned by symbol sends a skewed symbol's whole history to one task. `Segments` splits
each long series into contiguous segments of about equal row count and partitions windows by
(key, segment) instead. Results stay exact in one of two ways:

* for a bounded look-back, `assign` copies the preceding rows into each segment as overlap;
* for a running aggregate, `scan` merges in the partial aggregates of the other segments.

Segment boundaries align to slots: buckets of a million positions, or one second of timestamps. They
follow the actual density of the data, so a burst cannot overfill a segment by more than one slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.distributed.skew import find_skewed_keys, get_max_group_rows
from tickwright.functions.clock import floor_to_multiple
from tickwright.sources.scratch import materialize

SLOT_WIDTH = 1_000_000
MAX_BROADCAST_SLOTS = 1_000_000

# Segment ID for a series that is short enough not to be split.
_UNSPLIT = -1


class WindowFrame(Enum):
    """The rows of a series that an aggregate covers, relative to the current row."""

    SO_FAR = auto()
    LATER = auto()
    ALL = auto()


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be combined with `merge`."""

    value: Column
    reach: WindowFrame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> MergeableAggregate:
    """Return a mergeable sum of `value` over `frame`."""
    return MergeableAggregate(
        value, frame, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def min_aggregate(
    value: Column, frame: WindowFrame = WindowFrame.SO_FAR
) -> MergeableAggregate:
    """Return a mergeable minimum of `value` over `frame`."""
    return MergeableAggregate(value, frame, F.min, F.least)


def max_aggregate(
    value: Column, frame: WindowFrame = WindowFrame.SO_FAR
) -> MergeableAggregate:
    """Return a mergeable maximum of `value` over `frame`."""
    return MergeableAggregate(value, frame, F.max, F.greatest)


@dataclass(frozen=True, eq=False)
class Segments:
    """Segment boundaries for each key's series. Create an instance with `plan` or `by_time`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    position: Column
    size: int
    # Start and end row numbers for each slot of a skewed key; None if no key is skewed.
    slots: DataFrame | None = None
    # Whether a segment has so many duplicate sort keys that they need aggregating before the shuffle.
    crowded: bool = False
    # Whether per-slot tables, and therefore per-segment tables, are small enough to broadcast.
    few: bool = True

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        position: Column,
    ) -> Segments:
        """Compute segment boundaries for each key's series, sorted by `order_by`.

        `position` must be an integer that is non-decreasing in that order. The boundaries apply to
        any DataFrame with the same distinct keys and sort values as `df`, so an expensive
        DataFrame can be planned from its source.
        """
        unsplit = cls(
            tuple(keys), tuple(order_by), position, get_max_group_rows(df.sparkSession)
        )
        skewed_keys_df = find_skewed_keys(df, keys)
        if skewed_keys_df is None:
            return unsplit

        slots_df = materialize(
            df.join(F.broadcast(skewed_keys_df), list(keys), "left_semi")
            .groupBy(*keys, floor_to_multiple(position, SLOT_WIDTH).alias("_slot"))
            .agg(
                F.count_distinct(*order_by).alias("distinct"),
                F.count("*").alias("rows"),
            )
            .withColumn(
                "_end",
                F.sum("distinct").over(_frame(keys, ["_slot"], WindowFrame.SO_FAR)),
            )
            .withColumn("_start", F.col("_end") - F.col("distinct"))
        )
        duplicate_count = F.sum("rows") - F.sum("distinct")
        slot_count, max_duplicates = (
            slots_df.groupBy(*keys, unsplit._segment_of(F.col("_start")))
            .agg(F.count("*").alias("slots"), duplicate_count.alias("repeats"))
            .agg(F.sum("slots"), F.max("repeats"))
            .first()
        )
        return replace(
            unsplit,
            slots=slots_df.drop("distinct", "rows"),
            crowded=max_duplicates > unsplit.size,
            few=slot_count <= MAX_BROADCAST_SLOTS,
        )

    @classmethod
    def by_time(cls, ticks_df: DataFrame) -> Segments:
        """Compute segment boundaries for each symbol's ticks, ordered by timestamp."""
        return cls.plan(ticks_df, ["symbol"], ["ts"], F.unix_micros("ts"))

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a segment."""
        return (*self.keys, "segment")

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one segment of assigned rows."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def is_cut(self) -> Column:
        """Whether an assigned row belongs to a series that was split."""
        return F.col("segment") != _UNSPLIT

    def assign(self, df: DataFrame, look_back: int = 0) -> DataFrame:
        """Add `segment`, and copy at least `look_back` preceding rows into each segment.

        These overlap rows have `own` set to false. Drop them after the last window that needs them.
        """
        if self.slots is None:
            return df.withColumns({"segment": F.lit(_UNSPLIT), "own": F.lit(True)})

        owner_segment = F.coalesce(self._segment_of(F.col("_start")), F.lit(_UNSPLIT))
        segment = owner_segment
        if look_back:
            first = F.greatest(owner_segment + 1, self._segment_of(F.col("_end")))
            last = self._segment_of(F.col("_end") + (look_back - 1))
            overlap_segments = F.when(first <= last, F.sequence(first, last)).otherwise(
                F.array()
            )
            segment = F.explode(F.concat(F.array(owner_segment), overlap_segments))
        return (
            df.withColumn("_slot", floor_to_multiple(self.position, SLOT_WIDTH))
            .join(self.join_side(self.slots), [*self.keys, "_slot"], "left")
            .withColumn("segment", segment)
            .withColumn("own", F.col("segment") == owner_segment)
            .drop("_slot", "_start", "_end")
        )

    def scan(
        self, segmented_df: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Drop overlap rows and add each aggregate, computed across the segments of its series.

        The rows are materialized if any series is split, so pass only the required columns.
        """
        df = segmented_df.filter("own")
        local_aggs = {
            name: spec.aggregate(spec.value).over(
                _frame(self.partition, self.order, spec.reach)
            )
            for name, spec in aggregates.items()
        }
        if self.slots is None:
            return df.withColumns(local_aggs)

        df = materialize(df)
        carry_aggs, merged_aggs = {}, {}
        for name, spec in aggregates.items():
            carry_window = _frame(
                self.keys, ["segment"], spec.reach, with_current=False
            )
            carry_aggs[f"_carried_{name}"] = spec.aggregate(
                spec.aggregate(spec.value)
            ).over(carry_window)
            merge = F.coalesce if spec.reach is WindowFrame.ALL else spec.merge
            merged_aggs[name] = merge(F.col(f"_carried_{name}"), F.col(name))
        carry_df = (
            df.filter(self.is_cut)
            .groupBy(*self.partition)
            .agg(*(column.alias(name) for name, column in carry_aggs.items()))
        )
        return (
            df.withColumns(local_aggs)
            .join(self.join_side(carry_df), list(self.partition), "left")
            .withColumns(merged_aggs)
            .drop(*carry_aggs)
        )

    def join_side(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a per-slot or per-segment table if the slot count allows it."""
        return F.broadcast(df) if self.few else df

    def _segment_of(self, row_number: Column) -> Column:
        return F.floor(row_number / self.size)


def _frame(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    frame: WindowFrame,
    with_current: bool = True,
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    if frame is WindowFrame.LATER:
        # Reverse the sort: a growing frame takes linear time, while a shrinking one is quadratic.
        return window.orderBy(*map(F.desc, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    if frame is WindowFrame.ALL:
        end = Window.unboundedFollowing
    else:
        end = Window.currentRow if with_current else -1
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
