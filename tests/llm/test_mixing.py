import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm import made_up
from tickwright.llm.mixing import MixtureTarget, mix_sources

DOC_COUNTS_BY_SOURCE = {"hot": 900, "middling": 200, None: 60, "rare": 9}


@pytest.fixture(scope="module")
def corpus():
    """Return a (source, word count) pair for each document."""
    rng = random.Random(16)
    sizes = [
        (source, rng.randint(1, 40))
        for source, n in DOC_COUNTS_BY_SOURCE.items()
        for _ in range(n)
    ]
    return [("wordless", 0), ("hot", 0), ("hot", 5000), *sizes]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    texts = {doc_id: "word\t" * size or None for doc_id, (_, size) in enumerate(corpus)}
    return made_up.create_documents_df(
        spark, texts, source=[source for source, _ in corpus]
    )


def entropy_and_epochs(mixture):
    rows = mixture.weights.collect()
    norm = sum(row["source_tokens"] ** mixture.exponent for row in rows)
    for row in rows:
        assert row["weight"] == pytest.approx(
            row["source_tokens"] ** mixture.exponent / norm
        )
    entropy = -sum(row["weight"] * math.log(row["weight"]) for row in rows) / math.log(
        len(rows)
    )
    return entropy, max(row["budget_tokens"] / row["source_tokens"] for row in rows)


def test_exponent_stops_at_entropy_target_or_epoch_limit(docs):
    entropy, epochs = entropy_and_epochs(
        mix_sources(docs, MixtureTarget(entropy=0.8, max_epochs=50))
    )
    assert entropy == pytest.approx(0.8) and epochs < 50
    entropy, epochs = entropy_and_epochs(
        mix_sources(docs, MixtureTarget(entropy=1, max_epochs=3))
    )
    assert entropy < 1 and epochs == pytest.approx(3)
    assert mix_sources(docs, MixtureTarget(entropy=0.1)).exponent == 1


def test_sampling_fills_each_token_budget_epoch_by_epoch(docs, corpus):
    mixture = mix_sources(docs, MixtureTarget(max_epochs=3.5))
    sampled_rows = sorted(mixture.draws.collect(), key=lambda row: row["start"])
    budgets = dict(mixture.weights.select("source", "budget_tokens").collect())
    assert budgets.keys() == DOC_COUNTS_BY_SOURCE.keys()
    for source, budget in budgets.items():
        source_rows = [row for row in sampled_rows if row["source"] == source]
        *offsets, total = accumulate(
            (corpus[row["doc_id"]][1] for row in source_rows), initial=0
        )
        assert [row["start"] for row in source_rows] == offsets and offsets[
            -1
        ] < budget <= total
        counts_by_id = Counter(row["doc_id"] for row in source_rows)
        counts = [
            counts_by_id[i]
            for i, (doc_source, size) in enumerate(corpus)
            if doc_source == source and size
        ]
        assert max(counts) - min(counts) <= 1
    rare_rows = [row for row in sampled_rows if row["source"] == "rare"]
    ids_by_epoch = [
        [row["doc_id"] for row in rare_rows if row["epoch"] == epoch]
        for epoch in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    )
    repartitioned_rows = mix_sources(
        docs.repartition(5), MixtureTarget(max_epochs=3.5)
    ).draws.collect()
    assert set(repartitioned_rows) == set(sampled_rows)


def test_single_source_is_sampled_once_and_empty_input_yields_no_rows(
    odd_docs, odd_texts, no_docs
):
    ids_with_words = {
        doc_id
        for doc_id, text in odd_texts.items()
        if made_up.split_lowercase_words(text)
    }
    assert made_up.index_by_doc_id(mix_sources(odd_docs).draws).keys() == ids_with_words
    assert mix_sources(no_docs).draws.count() == 0
