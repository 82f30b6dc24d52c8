import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import made_up
from tickwright.llm import toxicity
from tickwright.llm.text_cnn import TextCnnConfig, EncodedTexts, TextCnn

SMALL_ARCHITECTURE = TextCnnConfig(table_rows=2**16, steps=300)
# These synthetic words are placeholders for insults.
INSULTS = ["grumblot", "snarkwit", "blorfling"]


def make_toxic_text(rng, length):
    words = made_up.random_words(rng, length) + rng.sample(INSULTS, 2)
    return " ".join(rng.sample(words, len(words)))


def test_held_out_documents_are_classified_on_full_text(spark, odd_texts):
    rng = random.Random(6)
    toxic = {doc_id: make_toxic_text(rng, 60) for doc_id in range(5000, 5600, 8)}
    toxic[9001] = made_up.random_text(rng, 30_000) + " Snarkwit, grumblot."
    texts = (
        odd_texts
        | {doc_id: made_up.random_text(rng, 60) for doc_id in range(5000, 5600)}
        | toxic
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(5000, 5400)]
    labels += [(5000, 0), (5001, None), (5002, 7), (None, 1), (123456, 1)]
    langs = [rng.choice(["en", "de", None]) for _ in texts]
    rows = made_up.index_by_doc_id(
        toxicity.detect_toxicity(
            made_up.create_documents_df(spark, texts, lang=langs),
            spark.createDataFrame(labels, "doc_id long, toxic int"),
            SMALL_ARCHITECTURE,
        )
    )
    assert rows.keys() == texts.keys()
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert {doc_id for doc_id, row in rows.items() if row["rejected"]} == toxic.keys()


def test_rejects_nothing_without_labels(spark, odd_docs, odd_texts, no_docs):
    empty_labels = no_docs.selectExpr("doc_id", "0 as toxic")
    rejected = toxicity.detect_toxicity(
        odd_docs, empty_labels, SMALL_ARCHITECTURE
    ).toArrow()["rejected"]
    assert rejected.to_pylist() == [False] * len(odd_texts)
    assert (
        toxicity.detect_toxicity(no_docs, empty_labels, SMALL_ARCHITECTURE).count() == 0
    )


def test_thresholds_are_calibrated_per_language(spark):
    scores = {"shy": (0.105, 0.305), "loud": (0.695, 0.9), None: (0.1, 0.9)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 10
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.9, 0)], ["lang", "score", "toxic"]
    )
    expected = {"shy": 0.3, "loud": 0.7, None: 0.5, "rare": 0.5}
    assert dict(toxicity.calibrate_thresholds(scored_df).collect()) == expected


def test_wide_filters_learn_word_order():
    rng, labels = random.Random(7), np.arange(600) % 2
    phrases = [["lost get", "get lost"][label] for label in labels]
    texts = [
        f"{made_up.random_text(rng, 2)} {phrase} {made_up.random_text(rng, 2)}"
        for phrase in phrases
    ]
    encoded = EncodedTexts.of(pa.array(texts), SMALL_ARCHITECTURE).split()
    model = TextCnn(TextCnnConfig(table_rows=SMALL_ARCHITECTURE.table_rows))
    model.fit(encoded[:500], labels[:500])
    assert (
        np.mean((model.scores(EncodedTexts.join(encoded[500:])) >= 0.5) == labels[500:])
        >= 0.95
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    labels = np.array([1, 0, 1])
    texts = EncodedTexts.of(
        pa.array(["a b c d e", "c a", "f g a h"]), SMALL_ARCHITECTURE
    )
    model = TextCnn(SMALL_ARCHITECTURE)
    model.table *= 30
    # Padding has a pre-activation of exactly 0, where ReLU is not differentiable.
    model.filter_biases += 0.1
    model.weights[:] = rng.normal(size=len(model.weights)) / 4
    dense_grads, row_indices, row_grads = model.gradients(texts, labels)
    embedding_grad = np.zeros_like(model.table)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_loss():
        return -np.mean(np.log(np.abs(1 - labels - model.scores(texts))))

    embedding_grad[0] = 0
    for param, gradient in zip(model.parameters, [embedding_grad, *dense_grads]):
        base_loss = compute_loss()
        param += 1e-3 * gradient
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            np.sum(gradient**2), rel=0.05
        )
        param -= 1e-3 * gradient
