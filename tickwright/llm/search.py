"""Exact top-k inner-product search on a bit-sliced index of quantised vectors.

Vectors are hash-partitioned into blocks, each stored as one index row. Queries are grouped into
blocks too. Each tile (one index block and one query block) yields a local top k per query, and
Spark merges these into the global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm import bit_slices
from tickwright.llm.arrays import (
    flatten_lists,
    to_list_column,
    parent_indices,
    concat_ranges,
)
from tickwright.llm.corpus import deduplicate_by_key
from tickwright.sources.scratch import stage

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1_024
# Queries are scored in batches sized so that one bit slice of their sums has about this many words.
_SLICE_WORDS = 2_048


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each `embedding` component x to floor(scale * x); return `vec_id` and `vector`.

    Drops vectors that are null, have a null or non-finite component, or are large enough (a
    squared norm of 2**63) that their scores could overflow 64 bits. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    deduped_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null and non-finite components make this bound null, NaN or infinite.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return deduped_df.filter(squared_norm < 2.0**63).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A bit-sliced index of quantised vectors, stored as one row of bitmaps per block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> BitSlicedIndex:
        """Build an index from the output of `quantise`."""
        blocked_df, num_blocks = _assign_blocks(vectors, "block", block_rows)
        schema = "block int, vec_ids array<long>, least array<long>, slices binary"
        return cls(
            stage(blocked_df.groupBy("block").applyInArrow(_index_block, schema)),
            num_blocks,
        )

    def search(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id`, `score`.

        `queries` must come from `quantise`. A query never matches the row with its own id. Ties
        are broken by ascending id; if there are fewer than `k` other rows, all are returned.
        Vectors of unequal length are treated as zero-padded.
        """
        blocked_df, num_query_blocks = _assign_blocks(
            queries, "query_block", block_queries
        )
        query_blocks = blocked_df.groupBy("query_block").agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("queries")
        )
        join_keys = ["block", "query_block"]
        num_tiles = num_query_blocks * self.block_count
        num_partitions = min(
            num_tiles,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def replicate_blocks(
            df: DataFrame, other_block_col: str, num_replicas: int
        ) -> DataFrame:
            block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            return df.withColumn(other_block_col, block_ids).repartition(
                num_partitions, *join_keys
            )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from _search_tile(row, k)

        candidates = (
            replicate_blocks(self.blocks, "query_block", num_query_blocks)
            .join(
                replicate_blocks(query_blocks, "block", self.block_count).hint("merge"),
                join_keys,
            )
            .mapInArrow(search_tiles, "query_id long, vec_id long, score long")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Assign blocks of about `block_size` rows, hashing by id so equal vectors cause no skew."""
    num_blocks = max(math.ceil(vectors.count() / block_size), 1)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    return vectors.select(block.alias(block_col), "vec_id", "vector"), num_blocks


def _to_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Stack `vectors` as rows, truncated or zero-padded to `width` (default: the max length)."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(), width, 1)), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = values
    return matrix[:, : width or None]


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    min_values, slices = bit_slices.slice_attributes(
        _to_matrix(rows["vector"].combine_chunks())
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": to_list_column(
                rows["vec_id"].to_numpy(), np.array([0, len(rows)])
            ),
            "least": [min_values],
            "slices": [slices.tobytes()],
        }
    )


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    vec_ids = tile["vec_ids"].values.to_numpy()
    min_values = tile["least"].values.to_numpy()
    num_words = math.ceil(len(vec_ids) / 64)
    slices = np.frombuffer(tile["slices"].as_py(), "<u8").reshape(
        len(min_values), -1, num_words
    )
    inner_products = bit_slices.WeightedSums(min_values, slices)
    queries = tile["queries"].values
    all_query_ids = queries.field("vec_id").to_numpy()
    weights = _to_matrix(queries.field("vector"), len(min_values))
    batch_size = max(_SLICE_WORDS // num_words, 1)
    for batch_start in range(0, len(queries), batch_size):
        query_ids = all_query_ids[batch_start : batch_start + batch_size]
        constants, sums = inner_products(
            weights[batch_start : batch_start + batch_size]
        )
        eligible = bit_slices.to_bitmaps(vec_ids != query_ids[:, None])
        query_indices, row_indices = bit_slices.top_rows(sums, eligible, k)
        scores = constants[query_indices] + bit_slices.values_at(
            sums, query_indices, row_indices
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[query_indices],
                "vec_id": vec_ids[row_indices],
                "score": scores,
            }
        )
