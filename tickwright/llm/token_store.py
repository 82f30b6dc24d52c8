"""Read and write tokenised documents as seekable Zstandard files from Spark tasks.

A store is a directory of `seekable` files, each holding a range of documents sorted by `doc_id`,
and a Parquet `manifest` that lists them. Each task attempt uses unique file names and Spark
commits the manifest last, so orphaned files from failed or duplicate attempts are never read.

In DataFrames, token ids are packed as little-endian uint32 in the binary column `tokens`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwright.llm import shared_files
from tickwright.llm.arrays import iter_chunks, run_offsets
from tickwright.llm.batch_tokenizer import BatchTokenizer
from tickwright.llm.corpus import select_texts
from tickwright.llm.seekable import FrameReader, write_frames
from tickwright.sources.files import qualify_path
from tickwright.sources.scratch import stage, store, workspace

FILE_TOKENS = 2**26
_CHUNK_BYTES = 2**22
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, tokens binary"


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    eos_id: int,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenise `docs` without special tokens, append `eos_id` to each, and write to `store_dir`.

    Returns the manifest: `file`, `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens`, `start`.
    `file_tokens` is a soft limit on tokens per file, as documents are never split. Null or empty
    text encodes to just `eos_id`, and empty input produces an empty manifest. See the `corpus`
    module for other edge cases. Fails if `store_dir` already contains a store.
    """
    spark = docs.sparkSession
    uri = qualify_path(spark, store_dir)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenise(batches, tokenizer_json, eos_id)
        for _, file_docs in groupby(
            _assign_to_files(documents, file_tokens), itemgetter(0)
        ):
            file_name = f"tokens-{uuid.uuid4().hex}.zst"
            with shared_files.create(f"{uri}/{file_name}") as file:
                doc_ids, n_tokens = write_frames(
                    file, map(itemgetter(1), file_docs), id_bytes
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "n_docs": [len(doc_ids)],
                    "n_tokens": [n_tokens],
                }
            )

    # Sort before tokenising: range partitioning samples its input, running the upstream plan twice.
    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with workspace(spark, "token-files") as scratch_dir:
        files = stage(
            sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), scratch_dir
        )
        # This unpartitioned window only processes one row per file.
        start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
            "n_tokens"
        )
        return store(files.withColumn("start", start_offset), f"{store_dir}/manifest")


def read_tokens(
    spark: SparkSession, store_dir: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `tokens` and `n_tokens` from a store.

    If `requested_ids` is given, only the frames for its `doc_id`s are read and decompressed. Null,
    duplicate and unknown ids add no rows. A corrupt frame raises `CorruptFileError`.
    """
    uri = qualify_path(spark, store_dir)
    manifest = spark.read.parquet(f"{store_dir}/manifest")
    if requested_ids is None:
        requests = manifest.withColumn("wanted", F.lit(None).cast("array<long>"))
    else:
        requests = manifest.join(
            _group_requested_ids_by_file(manifest, requested_ids), "first_doc_id"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(
                    f"{uri}/{row['file']}", row["start"], row["wanted"]
                )

    documents = requests.repartition(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
    return documents.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


def _group_requested_ids_by_file(
    manifest: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    """Group requested ids by each file's `doc_id` range, in pages spanning at most 2**16 ids."""
    first_doc_ids = np.sort(manifest.select("first_doc_id").toArrow()[0].to_numpy())

    @F.arrow_udf("long")
    def lookup_first_doc_id(doc_ids: pa.Array) -> pa.Array:
        file_indices = np.searchsorted(first_doc_ids, doc_ids.to_numpy(), "right") - 1
        return pa.array(first_doc_ids).take(
            pa.array(file_indices, mask=file_indices < 0)
        )

    return (
        requested_ids.filter("doc_id is not null")
        .select("doc_id", lookup_first_doc_id("doc_id").alias("first_doc_id"))
        .groupBy("first_doc_id", F.shiftright("doc_id", 16).alias("page"))
        .agg(F.collect_set("doc_id").alias("wanted"))
    )


def _read_file(
    uri: str, start_offset: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    with shared_files.open_file(uri) as file:
        reader = FrameReader(file)
        frames = np.arange(len(reader.doc_ids))
        if requested_ids is not None:
            frames = frames[np.isin(reader.doc_ids, requested_ids)]
        for start, end in pairwise(
            run_offsets(reader.starts[frames] * 4 // _CHUNK_BYTES)
        ):
            chunk = frames[start:end]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[chunk],
                    "start": start_offset + reader.starts[chunk],
                    "tokens": [
                        reader.read(frame).astype("<u4").tobytes() for frame in chunk
                    ],
                }
            )


def _tokenise(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    tokenizer = None
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
        token_ids, offsets = tokenizer.encode(chunk["text"])
        for doc_id, (start, end) in zip(chunk["doc_id"].to_pylist(), pairwise(offsets)):
            yield doc_id, np.append(token_ids[start:end], eos_id)


def _assign_to_files(
    documents: Iterator[tuple[int, np.ndarray]], file_tokens: int
) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
    token_count = 0
    for document in documents:
        yield token_count // file_tokens, document
        token_count += len(document[1])
