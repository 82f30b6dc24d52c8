"""Exact substring deduplication: remove later occurrences of long repeated byte strings.

A byte is removed if it lies in a window of `min_length` bytes that also occurs earlier, either in a
document with a smaller id or at a smaller offset in the same document. Windows are evaluated on the
original input and never cross document boundaries. `SuffixIndex` finds matching suffixes; the
windows anchored at them are then compared byte for byte, so the result is exact.

Null texts, empty texts and texts shorter than a window are unchanged. See `corpus` for how other
irregular rows are handled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm import parcels
from tickwright.llm.arrays import (
    to_binary_column,
    iter_chunks,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    parent_indices,
    concat_ranges,
    sliding_byte_view,
)
from tickwright.llm.corpus import deduplicate_by_key, select_texts
from tickwright.llm.suffix_arrays import (
    SamplingConfig,
    unpack_location,
    hash_strings,
    pack_location,
)
from tickwright.llm.suffix_index import SHARD_BYTES, SuffixIndex
from tickwright.sources.scratch import stage, workspace

BATCHES = 4
BUCKET_MATCHES = 2**16
_CHUNK_BYTES = 2**20
_EXCERPT_BATCH_SIZE = 2**11
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"


def find_repeats(
    docs: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    batches: int = BATCHES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index the corpus in `batches` id ranges and return the result of `find_repeated_spans`."""
    spark = docs.sparkSession
    corpus = select_texts(docs)
    quantiles = [(i + 1) / batches for i in range(batches)]
    total_bytes, upper_bounds = corpus.agg(
        F.sum(F.octet_length("text")), F.percentile_approx("doc_id", quantiles)
    ).first()
    bound_filters = [F.col("doc_id") <= bound for bound in (upper_bounds or [])[:-1]]
    with workspace(spark, "suffix-matches") as matches_dir:
        # Delete the index levels first to free disk space for the excerpts.
        with workspace(spark, "suffix-index") as index_dir:
            index = SuffixIndex.create(
                spark, index_dir, total_bytes or 0, sampling, shard_bytes
            )
            for is_indexed, within_bound in pairwise(
                [F.lit(False), *bound_filters, F.lit(True)]
            ):
                index.add(corpus.filter(within_bound & ~is_indexed))
            matches = stage(index.matches(), matches_dir)
        return stage(find_repeated_spans(corpus, matches, sampling))


def find_repeated_spans(
    docs: DataFrame,
    matches: DataFrame,
    sampling: SamplingConfig,
    bucket_matches: int = BUCKET_MATCHES,
) -> DataFrame:
    """Return `doc_id` and the maximal byte `spans` to remove for each document with repeats.

    `matches` must come from an index of `docs`. They are bucketed by seed for comparison, with
    about `bucket_matches` per bucket. Buckets skewed by a hot seed are redistributed by a hash of
    each window's content.
    """
    buckets = max(math.ceil(matches.count() / bucket_matches), 1)
    sizes = matches.groupBy(F.col("seed") % buckets).count()
    overfull = [
        bucket
        for bucket, _ in sizes.filter(F.col("count") > 3 * bucket_matches).collect()
    ]
    # Map-side deduplication depends on row order; the merge join and sort make it deterministic.
    locations = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    excerpts = parcels.exchange(
        select_texts(docs).join(locations.hint("merge"), "doc_id"),
        partial(_extract_excerpts, sampling, buckets, overfull),
        _excerpt_dtype(sampling),
        buckets,
    )
    return (
        excerpts.mapInArrow(
            partial(_compare_excerpts, sampling), "doc_id long, span long"
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .mapInArrow(_merge_spans, _SPANS_SCHEMA)
    )


def remove_repeated_bytes(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for every document."""
    spans = F.coalesce("spans", F.array())
    return (
        select_texts(docs)
        .join(repeats, "doc_id", "left")
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            spans.alias("spans"),
            _remove_spans(F.col("text"), spans, whole_characters=False).alias("kept"),
        )
    )


def remove_repeated_text(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove repeated spans from `text` and drop documents that become empty.

    A character is retained if any of its bytes is, so texts remain valid UTF-8. Other columns,
    null texts and already empty texts pass through unchanged.
    """
    docs = deduplicate_by_key(docs)
    text, spans = docs["text"], repeats["spans"]
    spans_to_remove = F.coalesce(spans, F.array())
    retained_bytes = _remove_spans(
        F.coalesce(text, F.lit("")), spans_to_remove, whole_characters=True
    )
    deduped_text = F.when(text.isNotNull(), retained_bytes.cast("string")).alias("text")
    is_fully_removed = (spans[0]["start"] == 0) & (
        spans[0]["end"] == F.octet_length(text)
    )
    return (
        docs.join(repeats, "doc_id", "left")
        .filter(spans.isNull() | ~is_fully_removed)
        .select(
            *(
                deduped_text if name == "text" else docs[f"`{name}`"]
                for name in docs.columns
            )
        )
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_bytes(raw: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        segments, position = [], 0
        for span in doc_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and raw[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters and start < end < len(raw) and raw[end] & 0xC0 == 0x80
            ):
                end -= 1
            segments.append(raw[position:start])
            position = end
        return b"".join([*segments, raw[position:]])

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            (
                remove_from_bytes(raw.as_py(), doc_spans.as_py())
                for raw, doc_spans in pairs
            ),
            pa.binary(),
        )

    return remove_spans_udf(text.cast("binary"), spans)


def _excerpt_dtype(sampling: SamplingConfig) -> np.dtype:
    """Return the record dtype for the bytes of an anchor's windows; `copied` flags a duplicate."""
    metadata_fields = [
        ("bucket", "<u4"),
        ("doc_id", "<i8"),
        ("place", "<i8"),
        ("copied", "?"),
    ]
    return np.dtype(
        [
            *metadata_fields,
            ("content", f"S{sampling.min_length + sampling.choices - 1}"),
        ]
    )


def _extract_excerpts(
    sampling: SamplingConfig,
    buckets: int,
    overfull: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for excerpts in parcels.rebatch_records(_read_excerpts(sampling, buckets, batches)):
        excerpts, duplicates = _split_duplicates(excerpts)
        yield _scatter_duplicates(duplicates, buckets)
        is_skewed = np.isin(excerpts["bucket"], overfull)
        yield excerpts.compress(~is_skewed)
        for windows in parcels.rebatch_records(
            _explode_windows(excerpts.compress(is_skewed), sampling)
        ):
            windows, duplicates = _split_duplicates(windows)
            yield _scatter_duplicates(duplicates, buckets)
            windows["bucket"] = hash_strings(windows["content"]) % buckets
            yield windows


def _read_excerpts(
    sampling: SamplingConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    dtype = _excerpt_dtype(sampling)
    width = dtype["content"].itemsize
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["text"])
        data = np.append(data, np.zeros(width, np.uint8))
        locations, location_offsets = flatten_lists(chunk["places"])
        doc_ids = chunk["doc_id"].to_numpy()
        doc_indices = parent_indices(location_offsets)
        for batch_start in range(0, len(locations), _EXCERPT_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _EXCERPT_BATCH_SIZE)
            start, anchor_offset, count = unpack_location(locations[batch_slice])
            start += offsets[doc_indices[batch_slice]]
            content = sliding_byte_view(data, f"S{width}")[start]
            content_bytes = content.view(np.uint8).reshape(-1, width)
            content_bytes *= (
                np.arange(width) < (count + sampling.min_length - 1)[:, None]
            )
            seeds = (
                hash_strings(
                    sliding_byte_view(data, f"S{sampling.depth}")[start + anchor_offset]
                )
                >> 32
            )
            yield parcels.records(
                dtype,
                bucket=seeds % buckets,
                doc_id=doc_ids[doc_indices[batch_slice]],
                place=locations[batch_slice],
                content=content,
            )


def _explode_windows(
    excerpts: np.ndarray, sampling: SamplingConfig
) -> Iterator[np.ndarray]:
    """Explode `excerpts` into one excerpt per window."""
    for batch_start in range(0, len(excerpts), _EXCERPT_BATCH_SIZE):
        batch = excerpts[batch_start : batch_start + _EXCERPT_BATCH_SIZE]
        start, anchor_offset, count = unpack_location(batch["place"])
        rows = np.repeat(np.arange(len(batch)), count)
        window_offsets = concat_ranges(0, count)
        yield parcels.records(
            batch.dtype,
            doc_id=batch["doc_id"][rows],
            place=pack_location(
                start[rows] + window_offsets, anchor_offset[rows] - window_offsets, 1
            ),
            content=_extract_windows(batch, rows, window_offsets, sampling),
        )


def _extract_windows(
    excerpts: np.ndarray,
    rows: np.ndarray,
    window_offsets: np.ndarray,
    sampling: SamplingConfig,
) -> np.ndarray:
    byte_offsets = (
        rows * excerpts.itemsize + excerpts.dtype.fields["content"][1] + window_offsets
    )
    return sliding_byte_view(excerpts.view(np.uint8), f"S{sampling.min_length}")[
        byte_offsets
    ]


def _first_occurrence_indices(strings: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each fixed-width string."""
    codes = (
        to_binary_column(strings, np.arange(len(strings) + 1))
        .dictionary_encode()
        .indices
    )
    codes = codes.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _split_duplicates(excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split `excerpts` into first occurrences and duplicates, both in corpus order."""
    excerpts = excerpts.take(np.lexsort((excerpts["place"], excerpts["doc_id"])))
    first_indices = _first_occurrence_indices(excerpts["content"])
    counts = unpack_location(excerpts["place"])[2]
    # The window count distinguishes zero bytes in the text from zero padding.
    is_duplicate = (first_indices != np.arange(len(first_indices))) & (
        counts == counts[first_indices]
    )
    return excerpts.compress(~is_duplicate), excerpts.compress(is_duplicate)


def _scatter_duplicates(duplicates: np.ndarray, buckets: int) -> np.ndarray:
    """Flag known duplicates, clear their content and rebucket them by `doc_id`.

    They need no further comparison, so they do not have to be co-located with their matches.
    """
    duplicates["bucket"] = hash_strings(duplicates["doc_id"]) % buckets
    duplicates["copied"], duplicates["content"] = True, b""
    return duplicates


def _compare_excerpts(
    sampling: SamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = _excerpt_dtype(sampling)

    def to_span_batch(
        excerpts: np.ndarray, first: np.ndarray | int, last: np.ndarray
    ) -> pa.RecordBatch:
        start = unpack_location(excerpts["place"])[0]
        span = (start + first) << 32 | start + last + sampling.min_length
        return pa.record_batch({"doc_id": excerpts["doc_id"], "span": span})

    for _, chunks in parcels.receive(batches, dtype):
        distinct = np.empty(0, dtype)
        for chunk in chunks:
            candidates = parcels.concat_records(
                [distinct, chunk.compress(~chunk["copied"])], dtype
            )
            distinct, duplicates = _split_duplicates(candidates)
            for repeated in (duplicates, chunk.compress(chunk["copied"])):
                yield to_span_batch(
                    repeated, 0, unpack_location(repeated["place"])[2] - 1
                )
        first, last = _find_repeated_windows(distinct, sampling)
        yield to_span_batch(
            distinct.compress(last >= 0), first[last >= 0], last[last >= 0]
        )


def _find_repeated_windows(
    excerpts: np.ndarray, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each excerpt's first and last window found in an earlier excerpt, or -1 if none.

    An excerpt's windows all overlap, so these two cover every window between them. Equal windows
    have the same anchor offset, so each offset is compared separately.
    """
    _, anchor_offset, count = unpack_location(excerpts["place"])
    first, last = np.full((2, len(excerpts)), -1)
    for distance in range(sampling.choices):
        rows = np.flatnonzero(
            (anchor_offset >= distance) & (anchor_offset - distance < count)
        )
        first_indices = _first_occurrence_indices(
            _extract_windows(excerpts, rows, anchor_offset[rows] - distance, sampling)
        )
        rows = rows[first_indices != np.arange(len(rows))]
        first[rows] = anchor_offset[rows] - distance
        last[rows] = np.maximum(last[rows], first[rows])
    return first, last


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans, which must already be sorted."""
    for batch in batches:
        spans, offsets = flatten_lists(batch["spans"])
        # Shift documents into disjoint ranges so one running maximum works for the whole batch.
        shift = parent_indices(offsets) << 32
        starts = shift + (spans >> 32)
        max_ends = np.maximum.accumulate(shift + (spans & 0xFFFFFFFF))
        first_indices = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
        last_indices = np.append(first_indices[1:], len(spans)) - 1
        merged = pa.StructArray.from_arrays(
            [
                starts[first_indices] - shift[first_indices],
                max_ends[last_indices] - shift[first_indices],
            ],
            ["start", "end"],
        )
        span_lists = to_list_column(merged, np.searchsorted(first_indices, offsets))
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": span_lists})
