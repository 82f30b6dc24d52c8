"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets a suffix array, which is scanned against every level for long matches. It then
becomes a single-batch level, and levels with the same batch count are merged, like carries in a
binary counter. An index of n batches therefore has at most log2(n) + 1 levels, and each suffix is
rewritten at most that many times.

Suffixes are hash-partitioned into shards by prefix, so a task scans and merges one shard of every
level. Level files are immutable. A batch is part of the index once Spark has committed its matches
table; if it fails before the commit, add it again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import parcels, shared_files, suffix_arrays
from tickwright.llm.arrays import iter_chunks, flatten_bytes
from tickwright.llm.corpus import select_texts
from tickwright.llm.suffix_arrays import SamplingConfig
from tickwright.sources import files
from tickwright.sources.scratch import store

SHARD_BYTES = 2**24
_CHUNK_BYTES = 2**20
_MATCHES_SCHEMA = "doc_id long, place long, seed int"


class SuffixIndex:
    """An index in a shared `folder` initialised by `create`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        min_length, depth, self._shards = spark.read.parquet(
            f"{folder}/settings"
        ).first()
        self.sampling = SamplingConfig(min_length, depth)
        self._batch_folders = sorted(
            marker.removesuffix("/_SUCCESS")
            for marker in files.glob(spark, f"{folder}/matches/*/*/_SUCCESS")
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        expected_bytes: int,
        sampling: SamplingConfig = SamplingConfig(),
        shard_bytes: int = SHARD_BYTES,
    ) -> SuffixIndex:
        """Create an empty index with one shard per `shard_bytes` of expected text."""
        shards = max(math.ceil(expected_bytes / shard_bytes), 1)
        settings = {
            "min_length": sampling.min_length,
            "depth": sampling.depth,
            "shards": shards,
        }
        settings_df = spark.range(1, numPartitions=1)
        settings_df = settings_df.select(
            *(F.lit(value).alias(name) for name, value in settings.items())
        )
        settings_df.write.parquet(f"{folder}/settings")
        return cls(spark, folder)

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return len(self._batch_folders)

    def levels(self) -> list[range]:
        """Return each level's batch range, oldest first. Other `level-*` folders are obsolete."""
        return _level_ranges(self.batches)

    def add(self, docs: DataFrame) -> None:
        """Index a possibly empty batch of documents. Their ids must not already be indexed."""
        uri = files.qualify_path(self._spark, self._folder)
        sampling = self.sampling
        # Sort so that a retried task finds the same matches among its own suffixes.
        sorted_docs = select_texts(docs).sortWithinPartitions("doc_id")
        entries = parcels.exchange(
            sorted_docs,
            partial(_build_sorted_runs, sampling, self._shards),
            sampling.entry,
            self._shards,
        )
        matches = entries.mapInArrow(
            partial(_insert_batch, uri, sampling, self.batches), _MATCHES_SCHEMA
        )
        folder = f"{self._folder}/matches/{self.batches:08}/{uuid.uuid4().hex}"
        store(matches, folder)
        self._batch_folders.append(folder)

    def matches(self, since: int = 0) -> DataFrame:
        """Return `doc_id` and `place` for suffixes that match another; may contain duplicates.

        Matching suffixes have the same `seed`. If `since` is set, the result is limited to seeds
        matched in that batch or a later one.
        """

        def read_matches(folders: list[str]) -> DataFrame:
            return self._spark.read.schema(_MATCHES_SCHEMA).parquet(*folders)

        all_matches = read_matches(self._batch_folders)
        if since == 0:
            return all_matches
        return all_matches.join(
            read_matches(self._batch_folders[since:]).select("seed").distinct(), "seed"
        )


def _level_ranges(batches: int) -> list[range]:
    sizes = [
        1 << bit for bit in reversed(range(batches.bit_length())) if batches >> bit & 1
    ]
    return [
        range(sum(sizes[:index]), sum(sizes[: index + 1]))
        for index in range(len(sizes))
    ]


def _build_sorted_runs(
    sampling: SamplingConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Sort a task's suffixes into runs, deduplicating each run by `head` before the shuffle."""
    unsorted = (
        entries
        for chunk in iter_chunks(batches, _CHUNK_BYTES)
        for entries in suffix_arrays.extract_anchored_suffixes(
            chunk["doc_id"].to_numpy(), *flatten_bytes(chunk["text"]), sampling
        )
    )
    for entries in parcels.rebatch_records(unsorted):
        run, matches = suffix_arrays.sort_suffixes(entries)
        run["bucket"] = suffix_arrays.hash_strings(run["head"]) % shards
        matches["bucket"] = suffix_arrays.hash_strings(matches["doc_id"]) % shards
        matches["matched"] = True
        yield parcels.concat_records([run, matches], sampling.entry)


def _insert_batch(
    uri: str, sampling: SamplingConfig, batch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Insert batch number `batch` into this task's shards and yield the matches."""
    dtype = sampling.entry
    target_level = _level_ranges(batch + 1)[-1]

    def get_shard_uri(level: range, shard: int) -> str:
        return f"{uri}/level-{level.start}-{level.stop}/shard-{shard}"

    for shard, chunks in parcels.receive(batches, dtype):
        suffix_array = np.empty(0, dtype)
        for chunk in chunks:
            yield _matches_to_record_batch(chunk.compress(chunk["matched"]))
            runs = parcels.concat_records(
                [suffix_array, chunk.compress(~chunk["matched"])], dtype
            )
            suffix_array, matches = suffix_arrays.sort_suffixes(runs)
            yield _matches_to_record_batch(matches)
        arrays_to_merge = []
        for level in _level_ranges(batch):
            level_array = parcels.unpack(
                shared_files.read_buffer(get_shard_uri(level, shard)), dtype
            )
            suffix_array, matches = suffix_arrays.merge_scan(suffix_array, level_array)
            yield _matches_to_record_batch(matches)
            if level.start in target_level:
                arrays_to_merge.append(level_array)
        while arrays_to_merge:
            suffix_array = suffix_arrays.merge(suffix_array, arrays_to_merge.pop())
        with shared_files.create(get_shard_uri(target_level, shard)) as file:
            file.write(parcels.pack(suffix_array))


def _matches_to_record_batch(matches: np.ndarray) -> pa.RecordBatch:
    seeds = (suffix_arrays.hash_strings(matches["head"]) >> 32).astype(np.int32)
    return pa.record_batch(
        {"doc_id": matches["doc_id"], "place": matches["place"], "seed": seeds}
    )
