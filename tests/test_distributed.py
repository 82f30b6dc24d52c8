"""Tests that the skew-safe primitives return exact results and distribute work across tasks."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, collect_by_key, records
from tickwright.distributed import skew
from tickwright.distributed.components import connected_components
from tickwright.distributed.neighbours import nearest_neighbours
from tickwright.distributed.ordering import (
    max_as_of,
    values_at_ranks,
    with_global_rank,
    with_previous,
)
from tickwright.distributed.segments import (
    SLOT_WIDTH,
    WindowFrame,
    Segments,
    max_aggregate,
    min_aggregate,
    total,
)
from tickwright.distributed.skew import dimension_join, salted_join


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def uneven_series(spark, rng):
    """Build a long series with gaps and a burst spanning several segments, plus a short series."""
    positions = [step * SLOT_WIDTH * 7 for step in range(-60, 200)] + list(
        range(1, 130)
    )
    values = {"long": [rng.randrange(-50, 50) for _ in positions], "short": [4, -1, 2]}
    rows = [
        (key, *pair) for key in values for pair in zip(sorted(positions), values[key])
    ]
    return spark.createDataFrame(rows, "key string, position long, value long"), values


def plan(df):
    return Segments.plan(df, ["key"], ["position"], F.col("position"))


def get_ordered_values(rows, key, column):
    return [
        row[column]
        for row in sorted(rows, key=lambda row: row["position"])
        if row["key"] == key
    ]


@pytest.mark.parametrize("look_back", [1, 39, 40, 95])
def test_look_back_spans_any_number_of_segments(uneven_series, split_above, look_back):
    df, values = uneven_series
    split_above(40)
    segments = plan(df)
    lagged_value = F.lag("value", look_back).over(segments.window)
    actual = records(
        segments.assign(df, look_back).withColumn("earlier", lagged_value).where("own")
    )
    for key, series in values.items():
        assert (
            get_ordered_values(actual, key, "earlier")
            == ([None] * look_back + series)[: len(series)]
        )


@pytest.mark.parametrize("segment_rows", [40, 10_000])
def test_scan_aggregates_over_entire_series(uneven_series, split_above, segment_rows):
    df, values = uneven_series
    split_above(segment_rows)
    segments, value_col = plan(df), F.col("value")
    actual = records(
        segments.scan(
            segments.assign(df, look_back=3),
            so_far=total(value_col),
            later=min_aggregate(value_col, WindowFrame.LATER),
            overall=max_aggregate(value_col, WindowFrame.ALL),
        )
    )
    for key, series in values.items():
        following_mins = [
            min(series[start + 1 :], default=None) for start in range(len(series))
        ]
        assert get_ordered_values(actual, key, "so_far") == list(accumulate(series))
        assert get_ordered_values(actual, key, "later") == following_mins
        assert set(get_ordered_values(actual, key, "overall")) == {max(series)}


def test_segments_have_equal_sizes_regardless_of_density(spark, split_above):
    df = spark.range(3000).select(
        F.lit("busy").alias("key"), (F.col("id") ** 2).alias("step")
    )
    df = df.withColumn("position", F.col("step").cast("long") * SLOT_WIDTH)
    split_above(100)
    sizes_df = plan(df).assign(df).groupBy("segment").count()
    assert Counter(row["count"] for row in sizes_df.collect()) == {100: 30}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys(
    spark, split_above, shuffled_joins, how
):
    keys = ["hot"] * 2000 + [None] * 2000 + [f"key{i}" for i in range(2000)]
    fact_df = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    dim_df = spark.createDataFrame(
        [("hot", 1), ("key1", 2), ("key1", 3), (None, 4)], ["key", "v"]
    )
    split_above(20)

    joined_df = salted_join(fact_df, dim_df, ["key"], spread_by=["id"], how=how)
    actual = records(joined_df.withColumn("task", F.spark_partition_id()))
    partition_sizes = Counter(row.pop("task") for row in actual)
    assert_same_rows(actual, records(fact_df.join(dim_df, "key", how)))
    assert max(partition_sizes.values()) < len(actual) / 4


@pytest.mark.parametrize(("bound", "is_salted"), [(1000, False), (10, True)])
def test_dimension_is_broadcast_only_within_size_threshold(
    spark, split_above, shuffled_joins, monkeypatch, capsys, bound, is_salted
):
    keys = ["hot"] * 100 + [None, "cold", "unlisted"]
    fact_df = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    dim_df = spark.createDataFrame([("hot", 1), ("cold", 2), (None, 3)], ["key", "v"])
    split_above(20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", bound)

    joined_df = dimension_join(fact_df, dim_df, ["key"], spread_by=["id"], how="left")
    joined_df.explain()
    physical_plan = capsys.readouterr().out
    assert (
        ("_salt" in physical_plan) == ("hashpartitioning" in physical_plan) == is_salted
    )
    assert_same_rows(joined_df, records(fact_df.join(dim_df, "key", "left")))


@pytest.mark.parametrize("repeats", [0, 500])
def test_values_at_ranks_are_exact(spark, split_above, rng, repeats):
    random_values = [rng.randrange(-(10**9), 10**9) for _ in range(999)]
    values = {"big": random_values + [7] * repeats, "one": [5]}
    rows = [(key, value) for key in values for value in [*values[key], None]]
    split_above(100)
    result_df = values_at_ranks(
        spark.createDataFrame(rows, "key string, value long"),
        ["key"],
        F.col("value"),
        low=lambda n: n / 20,
        top=lambda n: n,
    )
    assert collect_by_key(result_df, "key") == {
        key: {
            "key": key,
            "low": sorted(group)[-(-len(group) // 20) - 1],
            "top": max(group),
        }
        for key, group in values.items()
    }


def test_global_rank_numbers_all_rows_in_order(spark, shuffled_joins, rng):
    rows = [(rng.choice([0, 0, rng.randrange(100)]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "value long, id long")
    ranked_df = with_global_rank(df, "place", F.desc("value"), F.asc("id"))
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert set(map(tuple, ranked_df.collect())) == {
        (*row, n) for n, row in enumerate(sorted_rows, 1)
    }


@pytest.mark.parametrize("simultaneous", [5, 400])
def test_with_previous_orders_by_time_then_id(spark, split_above, rng, simultaneous):
    timestamps = [at(rng.randrange(10_000)) for _ in range(300)] + [
        at(5000)
    ] * simultaneous
    rng.shuffle(timestamps)
    rows = sorted(
        ("a", ts, i * 100_000, rng.random()) for i, ts in enumerate(timestamps)
    )
    split_above(50)
    df = spark.createDataFrame(rows, ["key", "time", "id", "value"])
    result_df = with_previous(df, ["key"], "time", "id", "value").orderBy("time", "id")
    assert [row["previous"] for row in result_df.collect()] == [
        None,
        *(row[3] for row in rows[:-1]),
    ]


def test_max_as_of_includes_equal_timestamps_and_excludes_later_events(
    spark, split_above, rng
):
    events = [("a", at(rng.randrange(300)), rng.randrange(10**6)) for _ in range(200)]
    events += [("a", at(150), 10**6 + i) for i in range(300)]
    probes = [
        (key, at(second)) for key in "ab" for second in (-1, 20, 149, 150, 150, 400)
    ]
    split_above(25)
    result_df = max_as_of(
        spark.createDataFrame(events, "key string, time timestamp, value long"),
        spark.createDataFrame(probes, "key string, time timestamp"),
        ["key"],
        "time",
        "value",
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (key, ts, max((v for k, t, v in events if k == key and t <= ts), default=None))
        for key, ts in sorted(set(probes))
    ]


def test_connected_components_handles_long_chains_and_hubs(spark, split_above, rng):
    nodes = list(range(500))
    rng.shuffle(nodes)
    chain, (hub, *spokes), ring = nodes[:300], nodes[300:490], nodes[490:]
    edges = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes), (hub, hub)]
    edges += 2 * list(zip(ring, ring[1:] + ring[:1]))
    split_above(50)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    components = (chain, [hub, *spokes], ring)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (n, min(c)) for c in components for n in c
    )


def test_nearest_neighbours_meets_recall_target_with_many_duplicate_vectors(spark):
    walks = np.random.default_rng(1).normal(size=(3000, 20)).cumsum(axis=1)
    walks[:1000] = np.arange(20)
    points = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
        axis=1, keepdims=True
    )
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    vectors_df = spark.createDataFrame(rows, "id string, vector array<double>")

    actual = nearest_neighbours(vectors_df, k=5, stretch=64).toPandas()
    repartitioned = nearest_neighbours(
        vectors_df.repartition(3), k=5, stretch=64
    ).toPandas()
    assert sorted(actual.values.tolist()) == sorted(repartitioned.values.tolist())
    actual = actual.astype({"id": int, "neighbour": int})
    distances = np.sqrt(np.maximum(40 - 2 * points @ points.T, 0)) + np.diag(
        [np.inf] * len(points)
    )
    kth_distances = np.sort(distances, axis=1)[:, 4]
    assert (actual.groupby("id")["neighbour"].nunique() == 5).sum() == len(points)
    assert np.allclose(
        actual["distance"], distances[actual["id"], actual["neighbour"]], atol=1e-6
    )
    assert (actual["distance"] <= kth_distances[actual["id"]] + 1e-6).mean() >= 0.93
