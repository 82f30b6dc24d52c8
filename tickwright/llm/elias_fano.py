"""Elias-Fano encoded sequences, and trie levels built on them.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017).
Both are read in place, usually from a memory-mapped file, and support vectorised lookups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from tickwright.llm.arrays import lengths_to_offsets, sliding_byte_view

# The low bits of a value must fit in a single unaligned 64-bit read.
_MAX_LOW_BITS = 56


def join_sections(sections: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate byte arrays, prefixed by a header holding their count and offsets."""
    header = np.append(
        len(sections), lengths_to_offsets([len(section) for section in sections])
    )
    return np.concatenate([header.astype("<i8").view(np.uint8), *sections])


def split_sections(data: np.ndarray) -> list[np.ndarray]:
    """Return views of the byte arrays packed by `join_sections`."""
    header_bytes = 8 * (int(data[:8].view("<i8")[0]) + 2)
    offsets = header_bytes + data[8:header_bytes].view("<i8")
    return [data[start:end] for start, end in pairwise(offsets)]


class EliasFano:
    """A non-decreasing sequence of n integers in [0, u], using about 2 + log2(u / n) bits each.

    The low bits of each value are stored verbatim. The high bits are unary-coded: value `i` sets
    bit `i + high part` of a bit vector, so zeros separate the groups of equal high parts.
    """

    def __init__(self, data: np.ndarray) -> None:
        header, lows, self._highs = split_sections(data)
        self._count, self._low_bits = header.view("<i8").tolist()
        self._lows = sliding_byte_view(lows, "<i8")

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode the non-decreasing `values` as a byte array."""
        values, count = values.astype("<i8"), len(values)
        max_value = int(values[-1]) if count else 0
        low_bits = min(
            max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        value_bytes = values.view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        highs = np.zeros(count + (max_value >> low_bits) + 1, bool)
        highs[(values >> low_bits) + np.arange(count)] = True
        return join_sections(
            [
                np.array([count, low_bits], "<i8").view(np.uint8),
                np.append(np.packbits(lows, bitorder="little"), np.zeros(8, np.uint8)),
                np.packbits(highs, bitorder="little"),
            ]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._low_bits | self._low(
            positions
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or `len(self)` if there is none."""
        starts = self._group_starts
        group = np.minimum(values >> self._low_bits, len(starts) - 2)
        positions, ends = starts[group], starts[group + 1]
        active = np.flatnonzero(positions < ends)
        start = positions[active]
        end = ends[active]
        low = values[active] & (1 << self._low_bits) - 1
        while len(active):
            middle = start + end >> 1
            is_below = self._low(middle) < low
            start += is_below * (middle + 1 - start)
            end = middle + is_below * (end - middle)
            positions[active] = start
            pending = np.flatnonzero(start < end)
            active = active[pending]
            start = start[pending]
            end = end[pending]
            low = low[pending]
        return positions

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each value, or -1 if it is not found."""
        positions = self.successor(values)
        in_bounds = np.flatnonzero(positions < self._count)
        matches = in_bounds[self[positions[in_bounds]] == values[in_bounds]]
        result = np.full(len(values), -1)
        result[matches] = positions[matches]
        return result

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        """The select index. It is not serialised, as one pass over the bit vector rebuilds it."""
        return np.flatnonzero(np.unpackbits(self._highs, bitorder="little").view(bool))

    @cached_property
    def _group_starts(self) -> np.ndarray:
        zeros = np.flatnonzero(
            np.unpackbits(~self._highs, bitorder="little").view(bool)
        )
        return np.concatenate([[0], zeros - np.arange(len(zeros)), [self._count]])


class TrieLevel:
    """One trie level, storing the previous level's children as two monotone sequences.

    `pointers` holds the start offset of each parent's children. `keys` holds their labels, each
    offset by the last key before its parent's range, so all ranges form one ascending sequence.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._pointers, self._keys = map(EliasFano, split_sections(data))

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, parent_count: int
    ) -> np.ndarray:
        """Encode (parent, label) nodes as bytes. Nodes must be distinct and in ascending order."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        keys = np.append(0, labels + 1)
        bases = lengths_to_offsets(keys[pointers[1:]] * (np.diff(pointers) > 0))
        keys[1:] += bases[parents]
        return join_sections([EliasFano.encode(pointers), EliasFano.encode(keys)])

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each (parent, label) node's index, or -1 if not found or either input is -1."""
        valid = np.flatnonzero((parents >= 0) & (labels >= 0))
        start = self._pointers[parents[valid]]
        end = self._pointers[parents[valid] + 1]
        # The keys have a leading 0 sentinel, so key `start` is the one before the parent's range.
        nodes = self._keys.find(self._keys[start] + labels[valid] + 1) - 1
        result = np.full(len(parents), -1)
        result[valid] = np.where((nodes >= 0) & (nodes < end), nodes, -1)
        return result
