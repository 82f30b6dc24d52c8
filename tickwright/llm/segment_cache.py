"""A per-task cache that avoids tokenising the same word repeatedly."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tickwright.llm.arrays import to_binary_column, flatten_bytes

MAX_SEGMENTS = 500_000
MAX_SEGMENT_BYTES = 2**24


class SegmentCache:
    """Caches token ids by segment: a span of text that the tokenizer encodes independently.

    The cache is cleared when full, which affects performance but never results.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their token ids and per-text offsets.

        `can_split[i]` is true if a segment may end between bytes `i` and `i + 1` of `data`.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = can_split
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_column(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_bytes, byte_offsets = flatten_bytes(
            self._look_up(distinct).take(segments.indices)
        )
        return (
            token_bytes.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, segments: list[bytes]) -> pa.Array:
        cache = self._known
        if len(cache) > MAX_SEGMENTS or self._bytes > MAX_SEGMENT_BYTES:
            cache.clear()
            self._bytes = 0
        misses = [segment for segment in segments if segment not in cache]
        for segment, token_ids in zip(
            misses, self._encode([raw.decode(errors="replace") for raw in misses])
        ):
            cache[segment] = array("i", token_ids).tobytes()
        self._bytes += sum(map(len, misses))
        return pa.array([cache[segment] for segment in segments], pa.large_binary())
