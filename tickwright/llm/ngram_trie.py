"""One shard of a trigram model: an Elias-Fano trie with quantised Kneser-Ney probabilities.

The roots are the middle words ("pivots") of trigrams (before, pivot, word), so everything needed
for P(word | before, pivot) is stored under one root:

    pivot -> word               bigram cost
    pivot -> before             backoff cost of the context
    pivot -> before -> word     trigram cost

On the last level a word is labelled with its rank among the pivot's successors, which is much
smaller than its id. A cost is a quantised negative log10 probability, stored in one byte.

The contexts of a "split" pivot are partitioned across several shards. Each shard stores only some
of the pivot's bigrams, but their probabilities are computed over the whole corpus.
"""

from __future__ import annotations

import numpy as np

from tickwright.llm.arrays import lengths_to_offsets, run_offsets
from tickwright.llm.elias_fano import (
    EliasFano,
    TrieLevel,
    join_sections,
    split_sections,
)

STEPS_PER_DECADE = 24
# Ids at or above this value are hashes of rare words; each shard remaps its own to dense ids.
FIRST_HASHED_ID = 2**62


def to_costs(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to integer negative log10 costs."""
    return np.rint(-STEPS_PER_DECADE * np.log10(probabilities)).astype(np.int64)


def build_shard(
    trigrams: np.ndarray,
    global_bigrams: np.ndarray,
    split_pivots: np.ndarray,
    unigrams: tuple[np.ndarray, np.ndarray],
    discount: float,
) -> np.ndarray:
    """Build a serialised shard from distinct records with `before`, `pivot`, `word` and `count`.

    Counts that cannot be derived locally are passed in, aggregated over all shards. `split_pivots`
    has the `continuations` and `successors` of each split `pivot`, and `global_bigrams` has the
    `continuations` per `pivot` and `word`. `unigrams` holds the unigram probabilities of the words
    in `trigrams` and in `global_bigrams`; the latter take precedence.
    """
    num_trigrams = len(trigrams)
    global_end = len(trigrams) + len(global_bigrams)
    pivots, roots = np.unique(
        np.concatenate(
            [trigrams["pivot"], global_bigrams["pivot"], split_pivots["pivot"]]
        ),
        return_inverse=True,
    )
    trigram_root = roots[:num_trigrams]
    split_root = roots[global_end:]
    labels = np.concatenate(
        [trigrams["before"], trigrams["word"], global_bigrams["word"]]
    )
    is_hashed = labels >= FIRST_HASHED_ID
    num_plain_ids = labels[~is_hashed].max(initial=0) + 1
    hashed_ids, hashed_ranks = np.unique(labels[is_hashed], return_inverse=True)
    labels[is_hashed] = num_plain_ids + hashed_ranks

    context_root, context_label, context_idx = _distinct_nodes(
        trigram_root, labels[:num_trigrams]
    )
    bigram_root, bigram_label, nodes = _distinct_nodes(
        roots[:global_end], labels[num_trigrams:]
    )
    bigram_idx = nodes[:num_trigrams]
    global_bigram_idx = nodes[num_trigrams:]
    unigram_p = np.empty(len(bigram_root))
    unigram_p[bigram_idx], unigram_p[global_bigram_idx] = unigrams
    # Kneser-Ney continuation count: the number of distinct words preceding each bigram.
    continuations = np.bincount(bigram_idx, minlength=len(bigram_root))
    continuations[global_bigram_idx] = global_bigrams["continuations"]
    totals, successors = _count_by_context(bigram_root, continuations, len(pivots))
    bigram_offsets = lengths_to_offsets(successors)
    totals[split_root], successors[split_root] = (
        split_pivots["continuations"],
        split_pivots["successors"],
    )
    bigram_p, root_backoff = _interpolate(
        bigram_root, continuations, totals, successors, unigram_p, discount
    )
    totals, successors = _count_by_context(
        context_idx, trigrams["count"], len(context_root)
    )
    trigram_p, context_backoff = _interpolate(
        context_idx,
        trigrams["count"],
        totals,
        successors,
        bigram_p[bigram_idx],
        discount,
    )
    order = np.argsort(context_idx << 32 | bigram_idx)
    ranks = bigram_idx - bigram_offsets[trigram_root]
    pivot_counts = np.bincount(trigram_root, trigrams["count"], len(pivots)).astype(
        np.int64
    )
    sequences = (pivots, lengths_to_offsets(pivot_counts), bigram_offsets, hashed_ids)
    weights = (root_backoff, bigram_p, context_backoff, trigram_p[order])
    return join_sections(
        [
            np.array([num_plain_ids], "<i8").view(np.uint8),
            *map(EliasFano.encode, sequences),
            TrieLevel.encode(bigram_root, bigram_label, len(pivots)),
            TrieLevel.encode(context_root, context_label, len(pivots)),
            TrieLevel.encode(context_idx[order], ranks[order], len(context_root)),
            *(np.minimum(to_costs(p), 255).astype(np.uint8) for p in weights),
        ]
    )


class TrieShard:
    """Reader for a shard serialised by `build_shard`."""

    def __init__(self, data: np.ndarray) -> None:
        header, *sections = split_sections(data)
        self._plain_ids = int(header.view("<i8")[0])
        self._pivots, self._totals, self._first_bigrams, self._hashed = map(
            EliasFano, sections[:4]
        )
        self._bigrams, self._contexts, self._trigrams = map(TrieLevel, sections[4:7])
        self._root_costs, self._bigram_costs = sections[7:9]
        self._context_costs, self._trigram_costs = sections[9:]

    def counts(self, pivots: np.ndarray) -> np.ndarray:
        """Return each pivot's occurrence count in the training data."""
        roots = self._roots(pivots)
        return np.where(
            roots >= 0, self._totals[roots + 1] - self._totals[roots.clip(0)], 0
        )

    def costs(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each `word`'s cost given `before` and `pivot`, and the indices of partial costs.

        If the bigram is missing from the shard, the cost includes only the backoff to that bigram.
        """
        roots = self._roots(trigrams["pivot"])
        bigrams = self._children(self._bigrams, roots, trigrams["word"])
        contexts = self._children(self._contexts, roots, trigrams["before"])
        costs = np.zeros(len(trigrams), np.int64)
        costs += _lookup_costs(self._bigram_costs, bigrams)
        costs += _lookup_costs(self._context_costs, contexts)
        matched = np.flatnonzero((bigrams >= 0) & (contexts >= 0))
        ranks = bigrams[matched] - self._first_bigrams[roots[matched]]
        nodes = self._trigrams.find(contexts[matched], ranks)
        costs[matched[nodes >= 0]] = self._trigram_costs[nodes[nodes >= 0]]
        return costs, np.flatnonzero(bigrams < 0)

    def bigram_costs(self, pairs: np.ndarray, unigram_costs: np.ndarray) -> np.ndarray:
        """Return each `word`'s cost given its `pivot`, backing off for bigrams not in the shard."""
        roots = self._roots(pairs["pivot"])
        bigrams = self._children(self._bigrams, roots, pairs["word"])
        fallback_costs = unigram_costs + _lookup_costs(self._root_costs, roots)
        return np.where(
            bigrams >= 0, _lookup_costs(self._bigram_costs, bigrams), fallback_costs
        )

    def _roots(self, pivots: np.ndarray) -> np.ndarray:
        unique_pivots, inverse = np.unique(pivots, return_inverse=True)
        return self._pivots.find(unique_pivots)[inverse]

    def _children(
        self, level: TrieLevel, roots: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        labels = np.where(word_ids < self._plain_ids, word_ids, -1)
        hashed_idx = np.flatnonzero(word_ids >= FIRST_HASHED_ID)
        hashed_ranks = self._hashed.find(word_ids[hashed_idx])
        labels[hashed_idx] = np.where(
            hashed_ranks >= 0, self._plain_ids + hashed_ranks, -1
        )
        parents, labels, inverse = _distinct_nodes(roots + 1, labels + 1)
        return level.find(parents - 1, labels - 1)[inverse]


def _distinct_nodes(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate and sort (parent, label) pairs, returning parents, labels and inverse indices."""
    pairs, inverse = np.unique(parents << 32 | labels, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, inverse


def _count_by_context(
    contexts: np.ndarray, counts: np.ndarray, num_contexts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and the number of n-grams for each context."""
    return np.bincount(contexts, counts, num_contexts), np.bincount(
        contexts, minlength=num_contexts
    )


def _interpolate(
    contexts: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    successors: np.ndarray,
    lower_order_p: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's smoothed probability and each context's backoff weight."""
    backoff = discount * successors / totals
    return (counts - discount) / totals[contexts] + backoff[
        contexts
    ] * lower_order_p, backoff


def _lookup_costs(costs: np.ndarray, nodes: np.ndarray) -> np.ndarray | int:
    """Return the cost of each node, or 0 for a missing node (-1)."""
    return costs[nodes] * (nodes >= 0) if len(costs) else 0
