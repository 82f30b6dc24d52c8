"""Shingling, MinHash signatures and sequential Bayesian verification of candidate pairs.

The signatures of a candidate pair are compared one batch of hashes at a time. After each batch,
the pair is pruned if its posterior probability of meeting the threshold has fallen below the
miss probability (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012). Exact Jaccard similarity is computed only for the remaining pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tickwright.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tickwright.llm.words import combine_hashes, mix64, split_on_space


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH recall parameters for near-duplicate detection."""

    # Minimum Jaccard similarity between the word shingle sets of matching documents.
    threshold: float = 0.8
    shingle_words: int = 5
    # Upper bound on both the probability that a pair exactly at the threshold shares no band and
    # the posterior probability that a pruned pair was a match. False negatives are far rarer for
    # more similar pairs.
    miss_probability: float = 1e-6
    hashes: int = 192
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.hashes % self.batch_hashes or self._bands_needed(1) > self.hashes:
            raise ValueError(
                "hashes must be whole batches, and enough for the miss probability"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest bands that satisfy `miss_probability`."""
        width = 1
        while (width + 1) * self._bands_needed(width + 1) <= self.hashes:
            width += 1
        return self._bands_needed(width), width

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) similarity
        posterior, whose mass above t equals the Binomial(n + 1, t) CDF at m.
        """
        t = self.threshold
        n_batches = self.hashes // self.batch_hashes
        min_matches = []
        for trials in range(self.batch_hashes + 1, self.hashes + 2, self.batch_hashes):
            pmf = (
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(trials)
            )
            min_matches.append(
                sum(p < self.miss_probability / n_batches for p in accumulate(pmf))
            )
        return min_matches

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether `intersection / union` meets the threshold, using integer arithmetic."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _bands_needed(self, width: int) -> int:
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(self.threshold**width))
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets.

    A text shorter than `shingle_words` produces one shingle; a text with no words produces none.
    """
    words = split_on_space(texts)
    lengths = np.diff(words.offsets)
    padding = shingle_words - 1
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes = padded_hashes[: len(padded_hashes) - padding]
    for shift in range(1, shingle_words):
        hashes = combine_hashes(hashes, padded_hashes[shift : shift + len(hashes)])
    counts = np.maximum(lengths - padding, lengths > 0)
    hashes = hashes[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.append(run_start_mask(hashes), True)
    is_run_start[offsets] = True
    unique_idx = np.flatnonzero(is_run_start)
    return hashes[unique_idx[:-1]], np.searchsorted(unique_idx, offsets)


def signatures(shingles: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of length `n_hashes` per set; empty sets get all zeros."""
    values = (shingles >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    minhashes = np.zeros((len(is_nonempty), n_hashes), np.uint32)
    minhashes[is_nonempty] = np.transpose(
        [np.minimum.reduceat(values * m, starts) for m in multipliers]
    )
    return minhashes


def band_keys(minhashes: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Compute one LSH key per band for each signature; sets that share a key are candidates."""
    n_bands, width = config.banding
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for column in range(width):
        keys = combine_hashes(
            keys, minhashes[:, column : n_bands * width : width].astype(np.uint64)
        )
    return keys.view(np.int64)


class PairVerifier:
    """Verifies candidate row pairs using the binary columns `signature` and `shingles`."""

    def __init__(
        self, signature: pa.Array, shingles: pa.Array, config: SimilarityConfig
    ) -> None:
        self._similarity = config
        self._signatures = (
            flatten_bytes(signature)[0].view(np.uint32).reshape(len(signature), -1)
        )
        data, byte_offsets = flatten_bytes(shingles)
        self._shingles = data.view(np.uint64)
        self._offsets = byte_offsets // 8
        self._sizes = np.diff(self._offsets)

    def survivors(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass signature pruning, by descending match count."""
        pair_idx = np.arange(len(left_rows))
        matches = np.zeros(len(left_rows), np.int64)
        batch_size = self._similarity.batch_hashes
        for batch_idx, min_matches in enumerate(self._similarity.least_matches):
            hashes = self._signatures[
                :, batch_idx * batch_size : (batch_idx + 1) * batch_size
            ]
            matches += (
                hashes[left_rows[pair_idx]] == hashes[right_rows[pair_idx]]
            ).sum(axis=1)
            pair_idx = pair_idx[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(pair_idx):
                break
        return pair_idx[np.argsort(-matches, kind="stable")]

    def linked_pairs(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass signature pruning and the exact Jaccard check."""
        pair_idx = self.survivors(left_rows, right_rows)
        left_rows, right_rows = left_rows[pair_idx], right_rows[pair_idx]
        intersection = np.array(
            [
                len(np.intersect1d(self._set(a), self._set(b), True))
                for a, b in zip(left_rows, right_rows)
            ]
        )
        union = self._sizes[left_rows] + self._sizes[right_rows] - intersection
        return pair_idx[self._similarity.is_reached(intersection, union)]

    def spanning_links(
        self, left_mask: np.ndarray, right_mask: np.ndarray, components: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest that connects `components` with matching rows.

        Each row in `left_mask` is compared with its LSH candidates in `right_mask`, skipping
        those already in the same connected component.
        """
        keys = band_keys(self._signatures, self._similarity)
        components = components.copy()
        right_mask = right_mask.copy()
        edges = []
        for row in np.flatnonzero(left_mask):
            right_mask[row] = False
            candidates = np.flatnonzero(right_mask & (components != components[row]))
            candidates = candidates[(keys[candidates] == keys[row]).any(axis=1)]
            candidates = candidates[
                self.survivors(np.full(len(candidates), row), candidates)
            ]
            batch_size = 4
            while len(candidates):
                for component in np.unique(
                    components[self._confirmed(row, candidates[:batch_size])]
                ):
                    edges.append((int(components[row]), int(component)))
                    components[components == component] = components[row]
                candidates = candidates[batch_size:][
                    components[candidates[batch_size:]] != components[row]
                ]
                batch_size = 8 * batch_size
        return edges

    def _set(self, row: int) -> np.ndarray:
        return self._shingles[self._offsets[row] : self._offsets[row + 1]]

    def _confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity to `row` meets the threshold."""
        shingle_ids, in_row = self._numbered
        sizes = self._sizes[candidates]
        row_shingles = shingle_ids[row]
        in_row[row_shingles] = 1
        hits = in_row[
            np.concatenate(
                [shingle_ids[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_row[row_shingles] = 0
        intersection = segment_sums(hits, lengths_to_offsets(sizes)).astype(np.int64)
        return candidates[
            self._similarity.is_reached(
                intersection, sizes + len(row_shingles) - intersection
            )
        ]

    @cached_property
    def _numbered(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The dictionary-encoded shingle sets and a zeroed membership mask indexed by their ids."""
        encoded = pa.array(self._shingles).dictionary_encode()
        shingle_ids = np.split(
            encoded.indices.to_numpy().astype(np.intp), self._offsets[1:-1]
        )
        return shingle_ids, np.zeros(len(encoded.dictionary), np.int32)
