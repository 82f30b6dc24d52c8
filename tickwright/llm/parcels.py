"""Shuffle large numbers of small records by packing them into a few Spark rows.

One row per n-gram or suffix would make a shuffle many times the size of the corpus. Instead, each
task packs its records for a bucket into a compressed payload (the `parcel` column), and Spark
shuffles the payloads. Records are NumPy structured arrays with a `bucket` field; a bytes field, if
any, must come last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import iter_groups, release_memory, run_offsets

Producer = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

# Above this many buckets, payloads would be too small to be efficient, so shuffle in stages.
FAN_OUT = 1024
_BUFFER_BYTES = 2**24
# Payloads need more processing per byte than ordinary rows.
_TASKS_PER_SHUFFLE_PARTITION = 4
_PAYLOAD_SCHEMA = "address long, lane long, parcel binary"


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of `dtype` from `fields`, the first of which must be an array."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def concat_records(chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate `chunks` into a single structured array."""
    byte_views = [np.empty(0, np.uint8), *(chunk.view(np.uint8) for chunk in chunks)]
    return np.concatenate(byte_views).view(dtype)


def rebatch_records(
    chunks: Iterable[np.ndarray], min_bytes: int = 2**22
) -> Iterator[np.ndarray]:
    """Coalesce small record arrays into batches of an efficient but bounded size."""
    buffer, buffered_bytes = [], 0

    def flush() -> np.ndarray:
        batch = concat_records(buffer, buffer[0].dtype)
        buffer.clear()
        return batch

    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= min_bytes:
            buffered_bytes = 0
            yield flush()
    if buffered_bytes:
        yield flush()


def pack(content: np.ndarray) -> bytes:
    """Compress records, splitting numeric fields into byte planes so high zero bytes form runs."""
    record_bytes = content.view(np.uint8).reshape(len(content), content.itemsize)
    numeric_width = _numeric_byte_width(content.dtype)
    planes = np.ascontiguousarray(record_bytes[:, :numeric_width].T)
    return zstandard.compress(
        np.concatenate([planes, record_bytes[:, numeric_width:]], axis=None), 1
    )


def unpack(parcel: bytes | pa.Buffer, dtype: np.dtype) -> np.ndarray:
    """Decompress a payload produced by `pack` into its original records."""
    decompressed = np.frombuffer(zstandard.decompress(parcel), np.uint8)
    count = len(decompressed) // dtype.itemsize
    numeric_width = _numeric_byte_width(dtype)
    record_bytes = np.empty((count, dtype.itemsize), np.uint8)
    record_bytes[:, :numeric_width] = (
        decompressed[: count * numeric_width].reshape(numeric_width, count).T
    )
    record_bytes[:, numeric_width:] = decompressed[count * numeric_width :].reshape(
        count, dtype.itemsize - numeric_width
    )
    return record_bytes.reshape(-1).view(dtype)


def count_shuffle_stages(buckets: int) -> int:
    """Return the number of shuffles in an `exchange`. Each keeps a copy of the records on disk."""
    return 1 if buckets <= FAN_OUT else 1 + count_shuffle_stages(-(-buckets // FAN_OUT))


def exchange(
    source: DataFrame,
    produce: Producer,
    dtype: np.dtype,
    buckets: int,
    *,
    divisible: bool = False,
) -> DataFrame:
    """Apply `produce` to `source` and shuffle the records by bucket, to be read with `receive`.

    Each bucket, even an empty one, goes to exactly one task. If `divisible` is true, Spark may
    instead split a large bucket across several tasks.

    A retried task must send the same records to each bucket, since some buckets may already have
    been read. If `produce` assigns buckets by row order, that order must be deterministic.
    """
    spark = source.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(buckets, _TASKS_PER_SHUFFLE_PARTITION * num_partitions)
    stride = 1
    while stride * FAN_OUT < buckets:
        stride *= FAN_OUT
    payloads = source.mapInArrow(
        partial(_emit_payloads, produce, stride), _PAYLOAD_SCHEMA
    )
    while stride > 1:
        stride //= FAN_OUT
        repack = partial(_emit_payloads, partial(_unpack_batches, dtype=dtype), stride)
        payloads = payloads.repartition(
            num_tasks, "address", "lane"
        ).sortWithinPartitions("address")
        payloads = payloads.mapInArrow(repack, _PAYLOAD_SCHEMA)
    if divisible:
        return payloads.hint("rebalance", "address").sortWithinPartitions("address")
    empty_payload = F.lit(pack(np.empty(0, dtype)))
    placeholders = spark.range(buckets, numPartitions=1).select(
        "id", "id", empty_payload
    )
    return (
        payloads.union(placeholders)
        .repartition(num_tasks, "address")
        .sortWithinPartitions("address")
    )


def receive(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each bucket in the partition with its records in bounded-size batches."""
    for bucket, bucket_batches in iter_groups(batches, "address"):
        yield bucket, rebatch_records(
            _unpack_batches(bucket_batches, dtype), _BUFFER_BYTES
        )


def _emit_payloads(
    produce: Producer, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of records into one payload per `address`, a range of `stride` buckets.

    `lane` is a salt with `stride` values that spreads an address across tasks. It is derived from
    the source partition id, so a retried task routes every record the same way.
    """
    salt = TaskContext.get().partitionId() % stride
    for content in rebatch_records(produce(batches), _BUFFER_BYTES):
        addresses = content["bucket"] // stride
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
        )
        offsets = run_offsets(addresses[order])
        payloads = [
            pack(content.take(order[start:end])) for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "address": addresses[order[offsets[:-1]]].astype(np.int64),
                "lane": np.full(len(payloads), salt, np.int64),
                "parcel": payloads,
            }
        )
    release_memory()


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield unpack(payload.as_buffer(), dtype)


def _numeric_byte_width(dtype: np.dtype) -> int:
    return sum(dtype[name].itemsize for name in dtype.names if dtype[name].kind != "S")
