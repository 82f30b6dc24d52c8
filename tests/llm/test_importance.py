import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import made_up
from tickwright.llm import importance

PUNCTUATION = re.escape(string.punctuation)


def ngrams(text):
    pattern = f"[{PUNCTUATION}]+|[^{PUNCTUATION}]+"
    tokens = [
        token
        for word in made_up.split_lowercase_words(text)
        for token in re.findall(pattern, word)
    ]
    return [*tokens, *zip([None, *tokens], tokens)]


def test_weights_equal_target_to_corpus_likelihood_ratio(spark):
    texts = dict(
        enumerate(
            [None, "", "Good words, good order.", "good words", "buy $$$ buy $$$"]
        )
    )
    docs = made_up.create_documents_df(spark, texts)
    buckets = 2**18
    rows = made_up.index_by_doc_id(
        importance.resample(docs, docs.filter("doc_id in (2, 3)"), 0.8, buckets)
    )

    def log_likelihood(text, train_ids):
        counts = Counter(
            ngram for doc_id in train_ids for ngram in ngrams(texts[doc_id])
        )
        total = counts.total() + buckets
        return sum(math.log((counts[ngram] + 1) / total) for ngram in ngrams(text))

    for doc_id, text in texts.items():
        expected = log_likelihood(text, [2, 3]) - log_likelihood(text, texts)
        assert rows[doc_id]["log_weight"] == pytest.approx(expected)
    assert [doc_id for doc_id in texts if not rows[doc_id]["selected"]] == [4]


def test_excludes_unlabelled_low_quality_documents(spark, odd_texts):
    rng = random.Random(12)
    high_quality = {5000 + n: made_up.random_text(rng, 200) for n in range(160)}
    low_quality = {
        6000 + n: " | ".join(made_up.random_words(rng, 50)) for n in range(40)
    }
    docs = made_up.create_documents_df(spark, odd_texts | high_quality | low_quality)
    target_df = docs.filter("doc_id between 5000 and 5079")
    rows = made_up.index_by_doc_id(
        importance.resample(docs, target_df, 200 / 243, buckets=500)
    )
    assert sum(row["selected"] for row in rows.values()) == 200 and len(rows) == 243
    assert not any(rows[doc_id]["selected"] for doc_id in low_quality)
    assert sum(rows[doc_id]["selected"] for doc_id in range(5080, 5160)) >= 78


def test_gumbel_top_k_samples_proportionally_to_weights(spark):
    weighted_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.log(F.col("id") % 3 + 1).alias("log_weight")
    )
    sampled_rows = (
        importance.gumbel_top_k(weighted_df, 1800).filter("selected").collect()
    )
    counts = Counter(row["doc_id"] % 3 for row in sampled_rows)
    assert [counts[group] for group in range(3)] == pytest.approx(
        [300, 600, 900], abs=60
    )


def test_samples_uniformly_when_target_is_empty(odd_docs, no_docs):
    weights = (
        importance.resample(odd_docs, no_docs, 0.5)
        .select("log_weight")
        .distinct()
        .collect()
    )
    assert weights == [(0.0,)]
    assert importance.resample(no_docs, odd_docs, 0.5).count() == 0
