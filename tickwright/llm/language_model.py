"""Distributed training and scoring of an unpruned trigram language model over a full corpus.

Text is tokenised into words, with ASCII letters lowercased, plus one end token. Probabilities are
interpolated Kneser-Ney estimates over add-one smoothed unigrams. The model is a directory of
`ngram_trie` shards, so no executor has to load all of it. Both training and scoring shuffle
trigrams to the shard of their pivot (middle word). Their costs (quantised negative log
probabilities) are then shuffled back and summed by document.

Trigrams with a very frequent pivot are salted across several shards to limit skew. The bigrams of
such a split pivot are aggregated in the shard of their last word, which also serves lookups that
other shards cannot resolve. Likewise, a rare word's count is looked up in that word's shard.

Shuffled trigrams are larger than the source text, so training and scoring run in multiple passes,
each releasing its shuffle data before the next starts. The number of passes does not affect scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import parcels, shared_files
from tickwright.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from tickwright.llm.corpus import select_texts
from tickwright.llm.ngram_trie import (
    FIRST_HASHED_ID,
    STEPS_PER_DECADE,
    TrieShard,
    build_shard,
    to_costs,
)
from tickwright.llm.words import combine_hashes, mix64, split_on_space
from tickwright.sources.files import qualify_path
from tickwright.sources.scratch import stage, store, workspace

_CHUNK_BYTES = 2**19
_COUNTING_BYTES = 2**24
# Scoring shares disk space with the trained model, so it needs more passes than training.
_SCORING_PASSES_PER_HOP = 2
# Id and placeholder hash of the end-of-text token, which also serves as the start-of-text context.
_BOUNDARY_TOKEN_ID = 0
# Fixed-point unit for unigram scores, which makes their sum independent of summation order.
_BASE_UNIT = 2.0**-34

_TRIGRAM_FIELDS = [
    ("bucket", "<u4"),
    ("before", "<i8"),
    ("pivot", "<i8"),
    ("word", "<i8"),
]
_TRIGRAM_COUNT_DTYPE = np.dtype([*_TRIGRAM_FIELDS, ("count", "<i8")])
_REQUEST_DTYPE = np.dtype([*_TRIGRAM_FIELDS, ("doc_id", "<i8")])
_PAIR_FIELDS = [("bucket", "<u4"), ("pivot", "<i8"), ("word", "<i8")]
_BIGRAM_DTYPE = np.dtype(
    [*_PAIR_FIELDS, ("origin", "<u4"), ("continuations", "<i8"), ("count", "<i8")]
)
_SPLIT_PIVOT_DTYPE = np.dtype(
    [("pivot", "<i8"), ("continuations", "<i8"), ("successors", "<i8")]
)
_SUM_FIELDS = ("n_tokens", "n_known", "base_cost", "cost")
# A response with `n_tokens == 0` is a forwarded lookup: the shard of its `word` fills in the cost.
_RESPONSE_DTYPE = np.dtype(
    [*_PAIR_FIELDS, ("doc_id", "<i8"), *((name, "<i8") for name in _SUM_FIELDS)]
)


@dataclass(frozen=True)
class ModelConfig:
    """Smoothing and sharding parameters for a trigram model."""

    discount: float = 0.75
    # Maximum number of most frequent words whose compact ids and counts are broadcast to all tasks.
    # Counts for other words are looked up in their shards. Does not affect scores.
    frequent_words: int = 2**20
    # Skew threshold: a pivot with a higher count is too large for one task, so its trigrams are
    # split into parts of about this size by the hash of the preceding word. Does not affect scores.
    context_tokens: int = 2**19
    # Training tokens per shard. Does not affect scores.
    shard_tokens: int = 2**20


class Vocabulary:
    """Frequent words, with ids assigned by descending count after the boundary token."""

    def __init__(
        self, word_counts: pa.Table, tokens: int, n_distinct: int, context_tokens: int
    ) -> None:
        hashes = word_counts["word"].to_numpy()
        counts = word_counts["count"].to_numpy()
        order = np.lexsort((hashes, -counts))
        order = order[hashes[order] != _BOUNDARY_TOKEN_ID]
        self._hashes = np.append(_BOUNDARY_TOKEN_ID, hashes[order])
        self._counts = np.append(
            counts[hashes == _BOUNDARY_TOKEN_ID].sum(), counts[order]
        )
        # Reserve one extra entry for all out-of-vocabulary words.
        self.total = tokens + n_distinct + 1
        self._parts = -(
            -self._counts[1:][self._counts[1:] > context_tokens] // context_tokens
        )

    def trigrams(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the `before`, `pivot` and `word` ids per token, and the token count per text."""
        words = split_on_space(texts)
        hashes = words.hashes()
        ids = self._index.get_indexer(hashes.view(np.int64))
        ids = np.where(ids >= 0, ids, (hashes >> 2).view(np.int64) | FIRST_HASHED_ID)
        padded_ids = np.insert(ids, np.append(0, words.offsets), _BOUNDARY_TOKEN_ID)
        pivot = padded_ids[1:-1]
        before = padded_ids[:-2] * (pivot != _BOUNDARY_TOKEN_ID)
        return {"before": before, "pivot": pivot, "word": padded_ids[2:]}, np.diff(
            words.offsets
        ) + 1

    def is_split(self, pivots: np.ndarray) -> np.ndarray:
        """Return a mask of the pivots whose trigrams are salted across multiple partition keys."""
        return (pivots != _BOUNDARY_TOKEN_ID) & (pivots <= len(self._parts))

    def places(self, trigrams: dict[str, np.ndarray]) -> np.ndarray:
        """Return each trigram's partition key: its pivot, or a salted key for a split pivot."""
        keys = trigrams["pivot"].copy()
        split_idx = np.flatnonzero(self.is_split(keys))
        rank = keys[split_idx] - 1
        before = trigrams["before"][split_idx]
        salt = (mix64(before.view(np.uint64)) >> 1).view(np.int64) % self._parts[rank]
        keys[split_idx] = (
            len(self._counts) + lengths_to_offsets(self._parts)[rank] + salt
        )
        return keys

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Convert training counts to add-one smoothed unigram probabilities."""
        return (counts + 1) / self.total

    def cached_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each frequent word, or 0 for a rare word."""
        return self._counts.take(ids, mode="clip") * (ids < FIRST_HASHED_ID)

    def counts(self, ids: np.ndarray, shard: TrieShard) -> np.ndarray:
        """Return the exact training count of each word. Rare words must belong to `shard`."""
        counts = self.cached_counts(ids)
        rare_idx = np.flatnonzero(ids >= FIRST_HASHED_ID)
        counts[rare_idx] = shard.counts(ids[rare_idx])
        return counts

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._hashes)


class TrigramModel:
    """A trained trigram model stored in `folder` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        metadata = spark.read.parquet(f"{folder}/facts").first()
        word_counts = spark.read.parquet(f"{folder}/frequent_words").toArrow()
        self.train_tokens: int = metadata["tokens"]
        self.distinct_trigrams: int = metadata["trigrams"]
        self.size_in_bytes: int = metadata["bytes"]
        self._uri = qualify_path(spark, folder)
        self._shards = metadata["shards"]
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(
                word_counts,
                metadata["tokens"],
                metadata["distinct"],
                metadata["context_tokens"],
            )
        )

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, config: ModelConfig = ModelConfig()
    ) -> TrigramModel:
        """Train on all n-grams in `docs` and save to `folder`, which must not contain a model."""
        spark = docs.sparkSession
        corpus = select_texts(docs).select("text")
        with workspace(spark, "ngram-counts") as scratch_dir:
            partial_counts = corpus.mapInArrow(_count_words, "word long, count long")
            counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            counts = stage(counts, scratch_dir)
            n_tokens, n_distinct, frequent_words = _summarise_word_counts(
                counts, config.frequent_words
            )
            word_counts = store(frequent_words, f"{folder}/frequent_words").toArrow()
            vocabulary = spark.sparkContext.broadcast(
                Vocabulary(word_counts, n_tokens, n_distinct, config.context_tokens)
            )
            shards = max(math.ceil(n_tokens / config.shard_tokens), 1)
            uri = qualify_path(spark, folder)
            staging_uri = qualify_path(spark, scratch_dir)
            totals = _count_ngrams(corpus, vocabulary, shards, scratch_dir).toArrow()
            split_totals = parcels.records(
                _SPLIT_PIVOT_DTYPE,
                **{n: totals[n].to_numpy() for n in _SPLIT_PIVOT_DTYPE.names},
            )
            write_shards = partial(
                _write_shards,
                uri,
                staging_uri,
                vocabulary,
                split_totals,
                config.discount,
            )
            route_bigrams = partial(_route_bigrams_to_origin, staging_uri)
            metadata = (
                parcels.exchange(
                    spark.range(shards), route_bigrams, _BIGRAM_DTYPE, shards
                )
                .mapInArrow(write_shards, "trigrams long, bytes long")
                .agg(
                    F.sum("trigrams").alias("trigrams"),
                    F.sum("bytes").alias("bytes"),
                    F.lit(n_tokens).alias("tokens"),
                    F.lit(n_distinct).alias("distinct"),
                    F.lit(shards).alias("shards"),
                    F.lit(config.context_tokens).alias("context_tokens"),
                )
            )
            store(metadata, f"{folder}/facts")
            vocabulary.destroy()
        return cls(spark, folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per doc.

        `score` is the text's log10 probability under the model and `base_score` is the add-one
        unigram baseline. `n_known` counts the tokens seen in training. Null or empty text is scored
        as a single end token. A model trained on an empty corpus gives every token probability 1.
        See the `corpus` module for how other edge-case rows are handled.

        Scores are computed eagerly, one subset of documents per pass, and materialised in shared
        storage. `docs` is read once per pass, so it must be deterministic.
        """
        corpus = select_texts(docs)
        n_passes = _SCORING_PASSES_PER_HOP * parcels.count_shuffle_stages(self._shards)
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_passes))
        scores = [
            stage(self._scores(corpus.where(bucket == pass_idx)))
            for pass_idx in range(n_passes)
        ]
        return reduce(DataFrame.union, scores)

    def _scores(self, corpus: DataFrame) -> DataFrame:
        vocabulary = self._vocabulary
        shards = self._shards
        emit_requests = partial(_emit_score_requests, vocabulary, shards)
        requests = parcels.exchange(
            corpus, emit_requests, _REQUEST_DTYPE, shards, divisible=True
        )
        process_requests = partial(
            _process_score_requests, self._uri, vocabulary, shards
        )
        responses = parcels.exchange(
            requests, process_requests, _RESPONSE_DTYPE, shards, divisible=True
        )
        aggregate_scores = partial(_aggregate_scores, self._uri, vocabulary)
        score = -F.sum("cost") / STEPS_PER_DECADE
        return (
            responses.mapInArrow(
                aggregate_scores,
                ", ".join(f"{name} long" for name in ("doc_id", *_SUM_FIELDS)),
            )
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (-F.sum(F.col("base_cost").cast("decimal(19,0)")) * _BASE_UNIT).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10.0, -score / F.sum("n_tokens")).alias("perplexity"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_hashes = (
        np.append(
            split_on_space(chunk["text"]).hashes(),
            np.full(len(chunk), _BOUNDARY_TOKEN_ID, np.uint64),
        )
        for chunk in iter_chunks(batches, _CHUNK_BYTES)
    )
    for hashes in parcels.rebatch_records(token_hashes, _COUNTING_BYTES):
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _summarise_word_counts(
    counts: DataFrame, max_words: int
) -> tuple[int, int, DataFrame]:
    """Return the total and distinct token counts, and up to `max_words` most frequent words."""
    bit_length = F.length(F.bin("count"))
    histogram = counts.groupBy(bit_length).agg(F.count("*"), F.sum("count")).collect()
    n_tokens, n_distinct, min_bit_length = 0, 0, 64
    for bin_bit_length, bin_words, bin_tokens in sorted(histogram, reverse=True):
        n_tokens = n_tokens + bin_tokens
        n_distinct = n_distinct + bin_words
        if n_distinct <= max_words:
            min_bit_length = bin_bit_length
    frequent_words = counts.where(
        (bit_length >= min_bit_length) | (F.col("word") == _BOUNDARY_TOKEN_ID)
    )
    return n_tokens, n_distinct, frequent_words


def _hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> 32) * np.uint64(n_buckets) >> 32


def _sum_trigram_counts(trigrams: np.ndarray) -> np.ndarray:
    """Group records by trigram and sum their counts."""
    before, pivot, word = (
        trigrams[name].view(np.uint64) for name in ("before", "pivot", "word")
    )
    return _sum_by_key(
        trigrams, combine_hashes(combine_hashes(mix64(before), pivot), word), ["count"]
    )


def _sum_by_key(records: np.ndarray, keys: np.ndarray, fields: list[str]) -> np.ndarray:
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    totals = records.take(order[offsets[:-1]])
    for name in fields:
        totals[name] = segment_sums(records[name][order], offsets)
    return totals


def _pair_keys(pairs: np.ndarray) -> np.ndarray:
    return combine_hashes(
        mix64(pairs["pivot"].view(np.uint64)), pairs["word"].view(np.uint64)
    )


def _group_totals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each element's group total, like a window sum partitioned by key."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    totals = np.empty(len(values), values.dtype)
    totals[order] = np.repeat(segment_sums(values[order], offsets), np.diff(offsets))
    return totals


def _save_records(uri: str, records: np.ndarray) -> None:
    with shared_files.create(uri) as file:
        file.write(parcels.pack(records))


def _load(uri: str, dtype: np.dtype) -> np.ndarray:
    return parcels.unpack(shared_files.read_buffer(uri), dtype)


def _open_shard(uri: str, shard_id: int) -> TrieShard:
    return TrieShard(
        np.frombuffer(
            shared_files.read_buffer(f"{uri}/shard-{shard_id}.trie"), np.uint8
        )
    )


def _count_ngrams(
    corpus: DataFrame, vocabulary: Broadcast[Vocabulary], shards: int, scratch_dir: str
) -> DataFrame:
    """Write each shard's n-gram counts to `scratch_dir` and return the totals per split pivot."""
    spark = corpus.sparkSession
    n_passes = parcels.count_shuffle_stages(shards)
    staging_uri = qualify_path(spark, scratch_dir)
    for pass_idx in range(n_passes):
        shard_range = range(
            shards * pass_idx // n_passes, shards * (pass_idx + 1) // n_passes
        )
        count_trigrams = partial(_count_trigrams, vocabulary, shards, shard_range)
        trigrams = parcels.exchange(
            corpus, count_trigrams, _TRIGRAM_COUNT_DTYPE, len(shard_range)
        )
        merge_trigrams = partial(
            _merge_trigrams, staging_uri, vocabulary, shards, shard_range
        )
        stage(trigrams.mapInArrow(merge_trigrams, "shard long"), scratch_dir)
    load_bigrams = partial(_load_bigrams, f"{staging_uri}/outgoing")
    sum_bigrams = partial(_sum_bigrams, staging_uri, vocabulary)
    totals = (
        parcels.exchange(spark.range(shards), load_bigrams, _BIGRAM_DTYPE, shards)
        .mapInArrow(
            sum_bigrams, ", ".join(f"{name} long" for name in _SPLIT_PIVOT_DTYPE.names)
        )
        .groupBy("pivot")
        .agg(*(F.sum(name).alias(name) for name in ("continuations", "successors")))
    )
    return stage(totals, scratch_dir)


def _count_trigrams(
    broadcast: Broadcast[Vocabulary],
    shards: int,
    due: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield partial trigram counts for the shard range `due`; `bucket` indexes into that range."""
    vocabulary = broadcast.value
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        trigrams, _ = vocabulary.trigrams(chunk["text"])
        shard_ids = _hash_to_bucket(vocabulary.places(trigrams), shards)
        in_range = (shard_ids >= due.start) & (shard_ids < due.stop)
        trigrams = {name: ids[in_range] for name, ids in trigrams.items()}
        bucket = shard_ids[in_range] - due.start
        yield _sum_trigram_counts(
            parcels.records(_TRIGRAM_COUNT_DTYPE, **trigrams, bucket=bucket, count=1)
        )


def _merge_trigrams(
    drafts: str,
    broadcast: Broadcast[Vocabulary],
    shards: int,
    due: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Save each shard's merged trigrams and, separately, bigrams that need cross-shard totals."""
    vocabulary = broadcast.value
    for shard_offset, chunks in parcels.receive(batches, _TRIGRAM_COUNT_DTYPE):
        shard_id, trigrams = due[shard_offset], np.empty(0, _TRIGRAM_COUNT_DTYPE)
        for chunk in chunks:
            trigrams = _sum_trigram_counts(
                parcels.concat_records([trigrams, chunk], _TRIGRAM_COUNT_DTYPE)
            )
        # Sort by pivot to improve compression.
        trigrams = trigrams.take(np.argsort(trigrams["pivot"]))
        _save_records(f"{drafts}/trigrams-{shard_id}", trigrams)
        is_cross_shard = vocabulary.is_split(trigrams["pivot"]) | (
            trigrams["word"] >= FIRST_HASHED_ID
        )
        cross_shard = {
            name: trigrams[name][is_cross_shard] for name in ("pivot", "word", "count")
        }
        bucket = _hash_to_bucket(cross_shard["word"], shards)
        bigrams = parcels.records(
            _BIGRAM_DTYPE,
            **cross_shard,
            bucket=bucket,
            origin=shard_id,
            continuations=1,
        )
        outgoing = _sum_by_key(bigrams, _pair_keys(bigrams), ["continuations", "count"])
        _save_records(f"{drafts}/outgoing-{shard_id}", outgoing)
        yield pa.record_batch({"shard": [shard_id]})


def _sum_bigrams(
    drafts: str, broadcast: Broadcast[Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Save bigrams with their global counts and yield partial totals per split pivot."""
    vocabulary = broadcast.value
    for shard_id, chunks in parcels.receive(batches, _BIGRAM_DTYPE):
        bigrams = parcels.concat_records(chunks, _BIGRAM_DTYPE)
        # Each context belongs to exactly one shard, so preceding words are never double-counted.
        bigrams["continuations"] = _group_totals(
            _pair_keys(bigrams), bigrams["continuations"]
        )
        # Bigrams ending in the same rare word are co-located, so their counts sum to the word's.
        # From here on, `count` holds the unigram count of `word`.
        words = bigrams["word"]
        word_counts = _group_totals(words, bigrams["count"])
        bigrams["count"] = np.where(
            words >= FIRST_HASHED_ID, word_counts, vocabulary.cached_counts(words)
        )
        _save_records(f"{drafts}/bigrams-{shard_id}", bigrams)
        split_bigrams = _split_bigrams(vocabulary, bigrams)
        totals = parcels.records(
            _SPLIT_PIVOT_DTYPE,
            pivot=split_bigrams["pivot"],
            continuations=split_bigrams["continuations"],
            successors=1,
        )
        totals = _sum_by_key(totals, totals["pivot"], ["continuations", "successors"])
        yield pa.record_batch({name: totals[name] for name in _SPLIT_PIVOT_DTYPE.names})


def _split_bigrams(vocabulary: Vocabulary, bigrams: np.ndarray) -> np.ndarray:
    """Return the distinct bigrams that have a split pivot."""
    split_bigrams = bigrams[vocabulary.is_split(bigrams["pivot"])]
    return _sum_by_key(split_bigrams, _pair_keys(split_bigrams), [])


def _load_bigrams(
    prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for shard_id in batch["id"].to_pylist():
            yield _load(f"{prefix}-{shard_id}", _BIGRAM_DTYPE)


def _route_bigrams_to_origin(
    drafts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for bigrams in _load_bigrams(f"{drafts}/bigrams", batches):
        bigrams["bucket"] = bigrams["origin"]
        yield bigrams


def _write_shards(
    uri: str,
    drafts: str,
    broadcast: Broadcast[Vocabulary],
    split: np.ndarray,
    discount: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = broadcast.value
    for shard_id, chunks in parcels.receive(batches, _BIGRAM_DTYPE):
        trigrams = _load(f"{drafts}/trigrams-{shard_id}", _TRIGRAM_COUNT_DTYPE)
        lookup_bigrams = _split_bigrams(
            vocabulary, _load(f"{drafts}/bigrams-{shard_id}", _BIGRAM_DTYPE)
        )
        bigrams = parcels.concat_records([*chunks, lookup_bigrams], _BIGRAM_DTYPE)
        unigram_probs = (
            vocabulary.probabilities(vocabulary.cached_counts(trigrams["word"])),
            vocabulary.probabilities(bigrams["count"]),
        )
        data = build_shard(trigrams, bigrams, split, unigram_probs, discount)
        with shared_files.create(f"{uri}/shard-{shard_id}.trie") as file:
            file.write(data)
        yield pa.record_batch({"trigrams": [len(trigrams)], "bytes": [len(data)]})


def _emit_score_requests(
    broadcast: Broadcast[Vocabulary], shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    vocabulary = broadcast.value
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        trigrams, lengths = vocabulary.trigrams(chunk["text"])
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), lengths)
        bucket = _hash_to_bucket(vocabulary.places(trigrams), shards)
        yield parcels.records(_REQUEST_DTYPE, **trigrams, bucket=bucket, doc_id=doc_ids)


def _process_score_requests(
    uri: str,
    broadcast: Broadcast[Vocabulary],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    vocabulary = broadcast.value
    for shard_id, chunks in parcels.receive(batches, _REQUEST_DTYPE):
        shard = _open_shard(uri, shard_id)
        for requests in chunks:
            counts = vocabulary.counts(requests["pivot"], shard)
            costs, unresolved = _local_costs(vocabulary, shard, requests)
            responses = parcels.records(
                _RESPONSE_DTYPE,
                doc_id=requests["doc_id"],
                n_tokens=1,
                n_known=counts > 0,
                base_cost=np.rint(
                    np.log10(vocabulary.total / (counts + 1)) / _BASE_UNIT
                ),
                cost=costs,
            )
            responses = _sum_by_key(responses, responses["doc_id"], list(_SUM_FIELDS))
            responses["bucket"] = _hash_to_bucket(responses["doc_id"], shards)
            yield responses
            forwarded = {name: unresolved[name] for name in ("doc_id", "pivot", "word")}
            yield parcels.records(
                _RESPONSE_DTYPE,
                **forwarded,
                bucket=_hash_to_bucket(forwarded["word"], shards),
            )


def _local_costs(
    vocabulary: Vocabulary, shard: TrieShard, requests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-local part of each cost, and the requests that need a forwarded lookup."""
    costs, miss_idx = shard.costs(requests)
    is_split = vocabulary.is_split(requests["pivot"][miss_idx])
    is_rare = requests["word"][miss_idx] >= FIRST_HASHED_ID
    backoff_idx = miss_idx[~is_split]
    unigram_costs = to_costs(
        vocabulary.probabilities(
            vocabulary.cached_counts(requests["word"][backoff_idx])
        )
    )
    costs[backoff_idx] += shard.bigram_costs(
        requests[backoff_idx], unigram_costs * ~is_rare[~is_split]
    )
    return costs, requests[miss_idx[is_split | is_rare]]


def _forwarded_costs(
    vocabulary: Vocabulary, shard: TrieShard, forwarded: np.ndarray
) -> np.ndarray:
    """Compute the costs left unresolved by `_local_costs`, using the shard of each `word`."""
    costs = to_costs(
        vocabulary.probabilities(vocabulary.counts(forwarded["word"], shard))
    )
    split_idx = np.flatnonzero(vocabulary.is_split(forwarded["pivot"]))
    costs[split_idx] = shard.bigram_costs(forwarded[split_idx], costs[split_idx])
    return costs


def _aggregate_scores(
    uri: str, broadcast: Broadcast[Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = broadcast.value
    for shard_id, chunks in parcels.receive(batches, _RESPONSE_DTYPE):
        shard = _open_shard(uri, shard_id)
        for responses in chunks:
            forwarded_idx = np.flatnonzero(responses["n_tokens"] == 0)
            responses["cost"][forwarded_idx] = _forwarded_costs(
                vocabulary, shard, responses[forwarded_idx]
            )
            totals = _sum_by_key(responses, responses["doc_id"], list(_SUM_FIELDS))
            yield pa.record_batch(
                {name: totals[name] for name in ("doc_id", *_SUM_FIELDS)}
            )
