"""Quality-based data selection by importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one to target text and one to
the raw corpus. A document's importance weight is the ratio of its likelihoods. Adding Gumbel noise
to the log weights and taking the top k yields a weighted sample without replacement
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.ordering import with_global_rank
from tickwright.llm.arrays import iter_chunks, segment_sums
from tickwright.llm.corpus import select_texts, deterministic_uniform
from tickwright.llm.words import combine_hashes, split_off_punctuation
from tickwright.sources.scratch import stage

BUCKETS = 10_000
_CHUNK_BYTES = 2**19


def resample(
    raw: DataFrame,
    target: DataFrame,
    fraction: float,
    buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample a `fraction` of the `raw` documents to approximate the `target` distribution.

    Returns every raw document with `doc_id`, `n_words`, `log_weight`, `sample_key`, `sample_rank`
    and `selected`. Both models are fitted on their full input. A text with no words has log
    weight 0. If the target has no words, all log weights are 0 and the sample is uniform.
    Nulls and duplicates are handled as described in `corpus`.
    """
    raw = select_texts(raw)
    target_counts = count_ngrams(select_texts(target), buckets)
    log_ratios = np.zeros(buckets)
    if target_counts.any():
        log_ratios = _smoothed_log_probs(target_counts) - _smoothed_log_probs(
            count_ngrams(raw, buckets)
        )
    weighted_docs = stage(_compute_log_weights(raw, log_ratios))
    return gumbel_top_k(weighted_docs, round(fraction * weighted_docs.count()), seed)


def gumbel_top_k(weighted_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Flag the top `k` rows by noisy `log_weight` as `selected`, breaking ties by lowest id."""
    noise = -F.log(-F.log(deterministic_uniform("doc_id", seed=seed)))
    keyed_docs = weighted_docs.withColumn("sample_key", F.col("log_weight") + noise)
    ranked_docs = with_global_rank(
        keyed_docs, "sample_rank", F.desc("sample_key"), "doc_id"
    )
    return ranked_docs.withColumn("selected", F.col("sample_rank") <= k)


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams in `docs` per hash bucket. `text` must not be null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            features, _ = ngram_buckets(chunk["text"], buckets)
            counts += np.bincount(features.ravel(), minlength=buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def ngram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of unigram and bigram buckets, and the per-text word offsets.

    Bigrams are aligned to their last word. A text's first word is paired with a start sentinel.
    """
    words = split_off_punctuation(texts)
    hashes = words.hashes()
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[words.offsets] = 0
    ngrams = np.stack([hashes, combine_hashes(prev_hashes[:-1], hashes)])
    return ((ngrams >> 32) * np.uint64(buckets) >> 32).view(np.int64), words.offsets


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts.sum() + len(counts)))


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            features, offsets = ngram_buckets(chunk["text"], len(log_ratios))
            log_weights = segment_sums(log_ratios[features].sum(axis=0), offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(offsets),
                    "log_weight": log_weights,
                }
            )

    return docs.mapInArrow(
        score_partition, "doc_id long, n_words long, log_weight double"
    )
