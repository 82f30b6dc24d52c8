"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwright.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    sliding_byte_view,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    return mix64(left * _GOLDEN_RATIO + right)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span in `data`, reading 8-byte blocks."""
    blocks = sliding_byte_view(np.append(data, np.zeros(7, np.uint8)), "<u8")
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] = segment_sums(
        combine_hashes(
            hashes[span_ids] + block_offsets.astype(np.uint64), extra_blocks
        ),
        lengths_to_offsets(n_extra_blocks),
    )
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """Words stored as byte spans of `data`; `offsets` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return the 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return hash_spans(self.data, self.starts, lengths)


def split_on_space(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _find_runs(data, offsets, (~is_space(data)).view(np.uint8))


def split_off_punctuation(texts: pa.Array) -> WordSpans:
    """Split like `split_on_space`, treating each run of ASCII punctuation as a separate word."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _find_runs(
        data, offsets, (~is_space(data)).view(np.uint8) + _IS_PUNCTUATION[data]
    )


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> WordSpans:
    """Find runs of same-class bytes within each text, skipping class 0 (separators)."""
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return WordSpans(
        data,
        starts,
        boundaries[word_runs + 1] - starts,
        np.searchsorted(starts, offsets),
    )
