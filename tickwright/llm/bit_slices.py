"""Arithmetic on bit-sliced indexes (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

Slice `s` of an attribute is a bitmap holding bit `s` of every row's value, 64 rows per word. One
bitwise operation therefore performs one step of an addition or comparison across all rows.
"""

from __future__ import annotations

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of `flags` into zero-padded 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack `bitmaps` into booleans along the last axis."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_attributes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each attribute's minimum and the slices (attribute, bit, word) of value - minimum."""
    min_values = rows.min(axis=0)
    deltas = np.ascontiguousarray((rows - min_values).T)
    bits = max(int(deltas.max()).bit_length(), 1)
    return min_values, np.stack(
        [to_bitmaps(deltas >> bit & 1 == 1) for bit in range(bits)], axis=1
    )


class WeightedSums:
    """Computes inner products of all indexed rows with weight vectors using shift-and-add."""

    def __init__(self, least: np.ndarray, slices: np.ndarray) -> None:
        self._least = least
        self._attributes, self._bits, self._words = slices.shape
        # Negative weights use the attribute's complement; the all-zero attribute is padding.
        operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:1])])
        self._operands = np.ascontiguousarray(operands.swapaxes(0, 1))

    def __call__(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a constant offset per row of `weights` and residual slices (bit, query, word)."""
        terms = self._terms_by_shift(weights)
        sums = []
        carries = np.zeros((1, len(weights), self._words), np.uint64)
        while len(carries) or len(sums) < self._bits + len(terms) - 1:
            bit_pos = len(sums)
            addends = [
                self._operands[bit_pos - shift].take(indices, axis=0)
                for shift, indices in enumerate(terms)
                if 0 <= bit_pos - shift < self._bits
            ]
            total, carries = _add_bitmaps(np.concatenate([carries, *addends]))
            sums.append(total)
        complement_offset = np.minimum(weights, 0).sum(axis=1) * (2**self._bits - 1)
        return weights @ self._least + complement_offset, np.stack(sums)

    def _terms_by_shift(self, weights: np.ndarray) -> list[np.ndarray]:
        """For each bit, return the operand indices (term, query) whose weight magnitude sets it."""
        operands = np.arange(self._attributes) + self._attributes * (weights < 0)
        magnitudes, terms = np.abs(weights), []
        for shift in range(int(magnitudes.max()).bit_length()):
            is_set = magnitudes >> shift & 1 == 1
            indices = np.sort(np.where(is_set, operands, 2 * self._attributes), axis=1)
            terms.append(indices[:, : is_set.sum(axis=1).max()].T)
        return terms


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save add the bitmaps of one bit position in place, returning the sum and carries."""
    remaining, n_carries = len(addends), 0
    carries = np.empty_like(addends[: remaining // 2])
    while n_adders := remaining // 3:
        remaining -= 2 * n_adders
        a = addends[remaining - n_adders : remaining]
        b = addends[remaining : remaining + n_adders]
        c = addends[remaining + n_adders : remaining + 2 * n_adders]
        carry = carries[n_carries : n_carries + n_adders]
        np.bitwise_and(a, b, out=carry)
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        n_carries += n_adders
    if remaining == 2:
        carries[n_carries] = addends[0] & addends[1]
    return np.bitwise_xor.reduce(addends[:remaining], axis=0), carries


def top_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top `k` values among its `eligible` rows.

    Starting from the most significant slice, rows are classified as confirmed, eliminated or still
    tied with the k-th value. Remaining ties are broken by row order.
    """
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bitmap in slices[::-1]:
        candidates = confirmed | tied & bitmap
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        confirmed = np.where(within_k, candidates, confirmed)
        tied = tied & np.where(within_k, ~bitmap, bitmap)
    remaining_slots = k - np.bitwise_count(confirmed).sum(axis=1, dtype=np.int64)
    selected = to_flags(confirmed)
    for query in np.flatnonzero(remaining_slots):
        selected[
            query, np.flatnonzero(to_flags(tied[query]))[: remaining_slots[query]]
        ] = True
    return np.divmod(np.flatnonzero(selected), selected.shape[1])


def values_at(slices: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Decode the values at the given (query, row) indices from `slices`, modulo 2**64."""
    bits = slices[:64, queries, rows // 64] >> (rows % 64).astype(np.uint64) & 1
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
