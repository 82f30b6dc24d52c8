import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tickwright.llm import minhash
from tickwright.llm.arrays import to_binary_column
from tickwright.llm.minhash import SimilarityConfig, PairVerifier
from tickwright.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = made_up.split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }


def test_groups_match_brute_force(spark, odd_texts):
    rng = random.Random(3)
    base = made_up.random_text(rng, 110)
    chain = [made_up.random_text(rng, 90)]
    for _ in range(25):
        chain.append(made_up.apply_random_edits(rng, chain[-1], 1))
    numbered_words = [f"w{i}" for i in range(24)]
    extra_texts = [
        # A large group with similarities around the threshold, and a chain with dissimilar ends.
        *(
            made_up.apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 2, 3]))
            for _ in range(150)
        ),
        *chain,
        # The prefix shares 17 of 20 shingles (exactly the threshold); the suffix shares only 16.
        *(
            " ".join(words)
            for words in (numbered_words, numbered_words[:21], numbered_words[4:])
        ),
    ]
    texts = odd_texts | dict(
        zip(rng.sample(range(5000, 9000), len(extra_texts)), extra_texts)
    )
    groups_df = near_duplicate_groups(
        made_up.create_documents_df(spark, texts), SimilarityConfig(0.85), 4000
    )
    actual = {
        doc_id: tuple(row.values())[1:]
        for doc_id, row in made_up.index_by_doc_id(groups_df).items()
    }
    assert actual == brute_force_groups(texts, 85)


def test_empty_input_yields_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    config = SimilarityConfig(threshold)
    bands, rows_per_band = config.banding
    assert bands * rows_per_band <= config.hashes
    assert (1 - threshold**rows_per_band) ** bands <= config.miss_probability


def test_bayesian_pruning_drops_only_dissimilar_pairs():
    rng = random.Random(4)
    config = SimilarityConfig(0.8)
    base = made_up.random_text(rng, 400)
    texts = [
        base,
        *(
            made_up.apply_random_edits(rng, base, edits)
            for edits in [8] * 200 + [40] * 200
        ),
    ]
    shingle_sets, offsets = minhash.shingle_sets(pa.array(texts), 5)
    signatures = pa.array(
        map(bytes, minhash.signatures(shingle_sets, offsets, config.hashes))
    )
    verifier = PairVerifier(signatures, to_binary_column(shingle_sets, offsets), config)
    assert sorted(verifier.survivors(np.zeros(400, int), np.arange(1, 401))) == list(
        range(200)
    )
