"""Approximate nearest neighbours among vectors of equal norm.

Sorting the vectors by the signs of random projections (SimHash) brings similar ones close together
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002). Each sort order
is split into blocks and vectors are compared within their block, so the work per sort is linear
and duplicate vectors cannot overload a task. Each vector is then compared with its two-hop
neighbours.

The number of sorts and the block boundaries depend only on the vectors, so the result is
independent of the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.ordering import with_global_rank
from tickwright.distributed.skew import salted_join
from tickwright.sources.scratch import materialize

BLOCK_SIZE = 128

_CODE_BITS = 62


def nearest_neighbours(
    vectors_df: DataFrame, k: int, stretch: int = BLOCK_SIZE
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each `vector`, keyed by its string `id`.

    `stretch` is the maximum block size. Returns `id`, `place` (rank), `neighbour` and `distance`.
    """
    if not 0 < 2 * k < stretch - 1:
        raise ValueError(f"need 0 < k < {stretch // 2}, not {k}")
    vectors_df = materialize(vectors_df.select("id", "vector"))
    candidates_df = materialize(
        _top_k_neighbours(_find_candidate_pairs(vectors_df, k, stretch), 2 * k)
    )
    candidates_df = candidates_df.select("id", "neighbour")
    first_hop_df = candidates_df.toDF("id", "via")
    second_hop_df = candidates_df.toDF("via", "far")
    two_hop_df = salted_join(first_hop_df, second_hop_df, ["via"], spread_by=["id"])
    pairs_df = materialize(
        candidates_df.union(
            two_hop_df.filter("id != far").select("id", "far")
        ).distinct()
    )
    neighbours_df = vectors_df.toDF("neighbour", "other")
    pairs_df = salted_join(
        pairs_df, neighbours_df, ["neighbour"], spread_by=["id"]
    ).join(vectors_df, "id")
    squared_diffs = F.zip_with("vector", "other", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return _top_k_neighbours(pairs_df.withColumn("distance", distance), k)


def _find_candidate_pairs(vectors_df: DataFrame, k: int, stretch: int) -> DataFrame:
    """Find each vector's `k` nearest neighbours within its block, for every sort order.

    Only IDs and hash codes go through the global sort.
    """
    num_vectors = max(vectors_df.count(), 1)
    num_blocks = math.ceil(num_vectors / stretch)
    # Each binary split of the sort order can separate two neighbours, so more splits need more sorts.
    split_depth = math.log2(num_blocks)
    num_sorts = 1 + math.ceil(2 * split_depth + split_depth**2 / 4)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"])
            for sort_id in range(num_sorts):
                hyperplanes = np.random.default_rng(sort_id).normal(
                    size=(points.shape[1], _CODE_BITS)
                )
                codes = (points @ hyperplanes > 0) @ (1 << np.arange(_CODE_BITS))
                columns = {
                    "id": batch["id"],
                    "sort": np.full(len(codes), sort_id),
                    "code": codes,
                }
                yield pa.record_batch(columns)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["members"]:
                yield _find_nearest_in_block(block.values, k)

    hashed_df = materialize(
        vectors_df.mapInArrow(hash_vectors, "id string, sort long, code long")
    )
    return (
        with_global_rank(
            hashed_df, "rank", "sort", "code", F.xxhash64("id", "sort"), "id"
        )
        .join(vectors_df, "id")
        .groupBy(F.expr(f"(rank - 1) * {num_blocks} div {num_vectors}"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("members"))
        .select("members")
        .mapInArrow(search_blocks, "id string, neighbour string, distance double")
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest_in_block(block: pa.StructArray, k: int) -> pa.RecordBatch:
    ids = block.field("id")
    points = _to_matrix(block.field("vector"))
    num_neighbours = min(k, len(ids) - 1)
    # For vectors of equal norm, the largest dot products correspond to the smallest distances.
    dissimilarity = -(points @ points.T)
    np.fill_diagonal(dissimilarity, np.inf)
    neighbour_idx = np.argpartition(dissimilarity, num_neighbours, axis=1)[
        :, :num_neighbours
    ].ravel()
    query_idx = np.repeat(np.arange(len(ids)), num_neighbours)
    distance = np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1)
    return pa.record_batch(
        {
            "id": ids.take(query_idx),
            "neighbour": ids.take(neighbour_idx),
            "distance": distance,
        }
    )


def _top_k_neighbours(pairs_df: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs and keep the `k` nearest neighbours per ID, with their rank in `place`."""
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    return (
        pairs_df.repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.min("distance").alias("distance"))
        .select("id", rank.alias("place"), "neighbour", "distance")
        .filter(F.col("place") <= k)
    )
