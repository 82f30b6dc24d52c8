"""Near-duplicate document clustering using MinHash LSH banding and Bayesian verification.

One cluster may contain a third of the corpus, so the pairs in an LSH bucket are never enumerated:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Verify each representative against one pivot, the best-connected document in any of its buckets.
   This resolves a typical cluster in linear time; the documents matching a pivot form a class.
3. Split buckets that still contain multiple classes into bounded-size blocks. A task takes a pair
   of blocks (a tile), verifies the cross-class candidate pairs and emits only a spanning forest.
4. Compute the connected components of all edges to get the clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.components import connected_components
from tickwright.llm import minhash
from tickwright.llm.arrays import (
    to_binary_column,
    iter_chunks,
    iter_groups,
    to_list_column,
)
from tickwright.llm.corpus import (
    deduplicate_by_key,
    select_texts,
    filter_by_ids,
    exclude_ids,
)
from tickwright.llm.minhash import SimilarityConfig, PairVerifier
from tickwright.sources.scratch import stage, workspace

BLOCK_SHINGLES = 2**18
# Per-document overhead added to its shingle count, which also bounds the documents per block.
_DOCUMENT_WEIGHT = 256
_CHUNK_BYTES = 2**19
_EDGE_SCHEMA = "one long, other long"

PersistFn = Callable[[DataFrame], DataFrame]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster `docs`, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each.

    `component_id` is the minimum document id in the cluster. Every edge is verified on the full
    shingle sets, and no bucket or candidate list is capped. Null texts and texts without words
    match nothing. See `corpus` for how other irregular rows are handled.
    `block_shingles` bounds per-task memory and does not affect the result.
    """
    corpus = select_texts(docs)
    with workspace(docs.sparkSession, "near-duplicates") as scratch:
        persist = partial(stage, within=scratch)
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        sketches = persist(
            corpus.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        sketches = persist(
            _with_group_totals(sketches, "digest", original=F.min("doc_id")).drop(
                "digest"
            )
        )
        members = persist(
            _bucket_members(sketches.filter("doc_id = original and n_shingles > 0"))
        )
        pivots = persist(_pivots(members))
        schema = "doc_id long, signature binary, shingles binary"
        shingle_sets = persist(
            filter_by_ids(corpus, pivots).mapInArrow(
                partial(_compute_shingle_sets, similarity), schema
            )
        )
        classes = persist(_assign_classes(pivots, shingle_sets, similarity))
        tiles = _assign_tiles(
            persist(_find_unresolved_members(members, classes)), block_shingles, persist
        )
        class_edges = classes.select("doc_id", "class").toDF("one", "other")
        edges = class_edges.union(_find_edges_in_tiles(tiles, shingle_sets, similarity))
        components = connected_components(_contract_edges(edges), "one", "other")
        clustered = sketches.join(
            components.toDF("original", "component"), "original", "left"
        )
        component_id = F.when(
            F.col("n_shingles") > 0, F.coalesce("component", "original")
        )
        component_id = F.coalesce(component_id, "doc_id").alias("component_id")
        clustered = stage(clustered.select("doc_id", "n_shingles", component_id))
    return clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the lowest-id document in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return exclude_ids(docs, near_duplicate_groups(docs, similarity).filter("not kept"))


def _with_group_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Join per-`key` aggregates onto each row, as a group may be too large for a window function.

    Grouping by a struct forces a separate shuffle of the aggregates, without which adaptive query
    execution cannot split the join's skewed partitions.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = (
        df.groupBy(F.struct(key).alias("group"))
        .agg(*agg_exprs)
        .select("group.*", *aggregates)
    )
    return df.join(grouped.hint("merge"), key)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        shingles, offsets = minhash.shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        signatures = minhash.signatures(shingles, offsets, similarity.hashes)
        band_keys = minhash.band_keys(signatures, similarity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "buckets": to_list_column(
                    band_keys.ravel(),
                    np.arange(len(band_keys) + 1) * band_keys.shape[1],
                ),
            }
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        shingles, offsets = minhash.shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        signatures = minhash.signatures(shingles, offsets, similarity.hashes)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "signature": to_binary_column(
                    signatures.ravel(),
                    np.arange(len(signatures) + 1) * signatures.shape[1],
                ),
                "shingles": to_binary_column(shingles, offsets),
            }
        )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared `bucket`.

    `reach` is the total size of the document's shared buckets.
    """
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared = _with_group_totals(members, "bucket", size=F.count("*")).filter("size > 1")
    return shared.withColumn(
        "reach", F.sum("size").over(Window.partitionBy("doc_id"))
    ).drop("size")


def _pivots(members: DataFrame) -> DataFrame:
    with_leader = _with_group_totals(
        members, "bucket", leader=F.max(F.struct("reach", "doc_id"))
    )
    return with_leader.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("pivot"))


def _assign_classes(
    pivots: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a `class` column: the pivot's id if the document matches its pivot, else its own id."""

    def verify_pivot_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in iter_chunks(batches, _CHUNK_BYTES, "shingles"):
            signatures, shingles = (
                pa.concat_arrays([pairs[name], pairs[f"pivot_{name}"]])
                for name in ("signature", "shingles")
            )
            indices = np.arange(len(pairs))
            matched = PairVerifier(signatures, shingles, similarity).linked_pairs(
                indices, indices + len(indices)
            )
            classes = np.array(pairs["doc_id"])
            classes[matched] = pairs["pivot"].take(matched)
            yield pairs.select(["doc_id", "pivot"]).append_column(
                "class", pa.array(classes)
            )

    return (
        pivots.filter("doc_id != pivot")
        .join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("pivot", "pivot_signature", "pivot_shingles"), "pivot")
        .mapInArrow(verify_pivot_pairs, "doc_id long, pivot long, class long")
        .union(pivots.filter("doc_id = pivot").select("doc_id", "pivot", "doc_id"))
    )


def _find_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets containing multiple classes, with their `pivot` and `class`."""
    is_mixed = F.min("class") != F.max("class")
    with_class = _with_group_totals(
        members.join(classes, "doc_id"), "bucket", is_mixed=is_mixed
    )
    return with_class.filter("is_mixed").select(
        "doc_id", "n_shingles", "pivot", "class", "bucket"
    )


def _assign_tiles(
    members: DataFrame, block_shingles: int, persist: PersistFn
) -> DataFrame:
    """Assign each document to one `tile` per block that may contain one of its candidates.

    A `family` is either a class larger than one block or the remaining documents sharing a pivot.
    Each family is hash-partitioned into as many blocks as it needs. A class does not need to be
    compared with itself.
    """
    docs = members.drop("bucket").distinct()
    num_blocks = F.ceil(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT) / block_shingles)
    docs = _with_group_totals(docs, "class", is_class=num_blocks > 1)
    family_key = F.when(F.col("is_class"), F.col("class")).otherwise(F.col("pivot"))
    docs = persist(docs.withColumn("name", F.xxhash64("is_class", family_key)))
    docs = _with_group_totals(docs, "name", blocks=F.least(num_blocks, F.count("*")))
    family = F.struct("name", "blocks", "is_class").alias("family")
    assignments = members.select("doc_id", "class", "bucket")
    assignments = persist(assignments.join(docs.select("doc_id", family), "doc_id"))
    doc_block = F.xxhash64(
        "family.name", F.pmod(F.xxhash64("doc_id"), F.col("family.blocks"))
    )
    candidate_block = F.xxhash64("met.name", "block")
    return (
        _with_group_totals(assignments, "bucket", families=F.collect_set("family"))
        .groupBy("doc_id", "class", "family")
        .agg(F.array_distinct(F.flatten(F.collect_list("families"))).alias("families"))
        .select("doc_id", "class", "family", F.explode("families").alias("met"))
        .filter("met != family or not family.is_class")
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("met.blocks") - 1)),
        )
        .select(
            "doc_id",
            "class",
            F.xxhash64(
                F.least(doc_block, candidate_block),
                F.greatest(doc_block, candidate_block),
            ).alias("tile"),
            (doc_block <= candidate_block).alias("is_left"),
            (doc_block >= candidate_block).alias("is_right"),
        )
    )


def _find_edges_in_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in iter_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            edges = PairVerifier(
                tile["signature"], tile["shingles"], similarity
            ).spanning_links(
                *(np.asarray(tile[name]) for name in ("is_left", "is_right", "class"))
            )
            if edges:
                yield pa.record_batch(list(zip(*edges)), ["one", "other"])

    return (
        tiles.join(shingle_sets.hint("merge"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(verify_tiles, _EDGE_SCHEMA)
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch's edges into star graphs to save most connected-components iterations."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                [batch["one"], batch["other"]], return_inverse=True
            )
            parents = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                endpoints = parents[endpoints]
            yield pa.record_batch({"one": nodes, "other": nodes[parents]})

    sorted_edges = edges.hint("rebalance", "other").sortWithinPartitions("other", "one")
    return sorted_edges.mapInArrow(contract_batches, _EDGE_SCHEMA).distinct()
