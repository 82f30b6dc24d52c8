"""Sparse suffix arrays, sampled so that every long repeat is detected.

Each window of `min_length` bytes has one anchor: the position whose following bytes have the lowest
hash (a minimizer; Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
The anchor depends only on the window's bytes, so equal windows have the same anchor offset, and
the suffixes at their anchors share a prefix of at least `depth` bytes. Adjacent windows usually
share an anchor, so only about one suffix in 35 is indexed.

Each entry stores the first `depth` bytes of its suffix in `head`, so arrays can be sorted, scanned
and merged without the source text. Its `place` field encodes which windows of the document it
anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickwright.llm import parcels
from tickwright.llm.arrays import run_start_mask, sliding_byte_view
from tickwright.llm.words import hash_spans

_SLICE_WINDOWS = 2**15
_POSITION_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SamplingConfig:
    """The minimum repeat length and the prefix length (`depth`) used to sort suffixes."""

    min_length: int = 100
    depth: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.min_length < 2**15:
            raise ValueError("need 8 <= depth <= min_length < 32768")

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_length - self.depth + 1

    @property
    def entry(self) -> np.dtype:
        """The suffix record dtype; `matched` flags entries shuffled only to report a match."""
        metadata_fields = [
            ("bucket", "<u4"),
            ("doc_id", "<i8"),
            ("place", "<i8"),
            ("matched", "?"),
        ]
        return np.dtype([*metadata_fields, ("head", f"S{self.depth}")])


def pack_location(
    start: np.ndarray, anchor_offset: np.ndarray, count: np.ndarray | int
) -> np.ndarray:
    """Pack a start byte, an anchor offset relative to it and a window count into one integer."""
    return start << 32 | anchor_offset << 16 | count


def unpack_location(location: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start byte, anchor offset and window count encoded by `pack_location`."""
    return location >> 32, location >> 16 & 0xFFFF, location & 0xFFFF


def hash_strings(strings: np.ndarray) -> np.ndarray:
    """Return a non-negative 63-bit hash of each fixed-width string."""
    width, count = strings.itemsize, len(strings)
    data = np.ascontiguousarray(strings).view(np.uint8)
    return (
        hash_spans(data, np.arange(count) * width, np.full(count, width)) >> 1
    ).view(np.int64)


def extract_anchored_suffixes(
    doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, sampling: SamplingConfig
) -> Iterator[np.ndarray]:
    """Yield unsorted suffix entries. Each window within a document maps to exactly one entry."""
    window_size = sampling.min_length
    doc_boundaries = np.concatenate([offsets, offsets - window_size + 1])
    for slice_start in range(0, len(data) - window_size + 1, _SLICE_WINDOWS):
        num_windows = min(_SLICE_WINDOWS, len(data) - window_size + 1 - slice_start)
        anchors = _find_minimizer_positions(
            data[slice_start:], num_windows, sampling.choices
        )
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[(doc_boundaries - slice_start).clip(0, num_windows)] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = slice_start + boundaries[:-1]
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        anchor_offsets = anchors[boundaries[:-1]] - boundaries[:-1]
        entries = parcels.records(
            sampling.entry,
            doc_id=doc_ids[doc_indices],
            place=pack_location(
                starts - offsets[doc_indices], anchor_offsets, np.diff(boundaries)
            ),
            head=sliding_byte_view(data, f"S{sampling.depth}")[starts + anchor_offsets],
        )
        yield entries.compress(starts + window_size <= offsets[doc_indices + 1])


def _find_minimizer_positions(
    data: np.ndarray, num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position for each of the first `num_windows` windows."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    keys = (
        sliding_byte_view(data, "<u8")[: num_windows + num_candidates - 1] * _MULTIPLIER
    )
    keys &= ~position_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & position_mask).view(np.int64)


def sort_suffixes(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array deduplicated by `head`, and all entries with a non-unique `head`.

    The earliest entry in corpus order is kept, so the array does not depend on input order.
    """
    entries = entries.take(np.argsort(entries["head"], kind="stable"))
    is_first = run_start_mask(entries["head"])
    match_indices = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
    matches = entries.take(match_indices)
    order = np.lexsort(
        (matches["place"], matches["doc_id"], np.cumsum(is_first[match_indices]))
    )
    entries[match_indices] = matches.take(order)
    return entries.compress(is_first), matches


def merge_scan(new: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match two suffix arrays on `head`; return unmatched `new` entries and matches from both."""
    ranks = np.searchsorted(level["head"], new["head"])
    in_bounds = np.flatnonzero(ranks < len(level))
    hits = in_bounds[level["head"][ranks[in_bounds]] == new["head"][in_bounds]]
    unmatched = new.take(np.delete(np.arange(len(new)), hits))
    return unmatched, parcels.concat_records(
        [new.take(hits), level.take(ranks[hits])], new.dtype
    )


def merge(new: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Merge two sorted suffix arrays without re-sorting."""
    ranks = np.searchsorted(level["head"], new["head"])
    order = np.insert(np.arange(len(level)), ranks, len(level) + np.arange(len(new)))
    return parcels.concat_records([level, new], new.dtype).take(order)
