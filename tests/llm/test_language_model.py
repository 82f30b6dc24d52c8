import json
import math
import random
import uuid
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from tests.llm import made_up
from tickwright.llm import parcels
from tickwright.llm.elias_fano import EliasFano, TrieLevel
from tickwright.llm.language_model import ModelConfig, TrigramModel
from tickwright.llm.ngram_trie import STEPS_PER_DECADE


def trigrams(text):
    tokens = [None, None, *made_up.split_lowercase_words(text), None]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def quantised(log_probability):
    return round(log_probability * STEPS_PER_DECADE) / STEPS_PER_DECADE


class ReferenceKneserNey:
    """Dict-based reference model that applies `quantise` to every stored log probability."""

    def __init__(self, texts, quantise):
        self.step = quantise
        self.unigrams = Counter()
        self.after = defaultdict(Counter)
        for text in texts:
            for first, middle, word in trigrams(text):
                self.unigrams[word] += 1
                self.after[middle,][word] += word not in self.after[first, middle]
                self.after[first, middle][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.total = self.unigrams.total() + len(self.unigrams) + 1

    def probability(self, context, word):
        if not context:
            return (self.unigrams[word] + 1) / self.total
        counts = self.after[context]
        lower_order_prob = self.probability(context[1:], word)
        return (
            counts[word] - 0.75 + 0.75 * len(counts) * lower_order_prob
        ) / self.totals[context]

    def score(self, context, word):
        if context and context not in self.totals:
            return self.score(context[1:], word)
        if not context or word in self.after[context]:
            return self.step(math.log10(self.probability(context, word)))
        backoff_weight = 0.75 * len(self.after[context]) / self.totals[context]
        return self.step(math.log10(backoff_weight)) + self.score(context[1:], word)


def assert_unigram_columns(row, text, reference):
    words = [word for _, _, word in trigrams(text)]
    assert row["n_tokens"] == len(words)
    assert row["n_known"] == sum(word in reference.unigrams for word in words)
    base_score = math.fsum(
        math.log10(reference.probability((), word)) for word in words
    )
    assert row["base_score"] == pytest.approx(base_score, rel=1e-9)


def test_scores_match_reference_model(
    spark, odd_texts, odd_docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    training = {doc_id: text for doc_id, text in odd_texts.items() if doc_id % 4 != 0}
    config = ModelConfig(shard_tokens=30_000)
    TrigramModel.train(
        made_up.create_documents_df(spark, training), str(tmp_path), config
    )
    model = TrigramModel(spark, str(tmp_path))
    reference = ReferenceKneserNey(training.values(), quantised)
    assert model.train_tokens == reference.unigrams.total() > 100_000
    assert model.size_in_bytes < 8 * model.distinct_trigrams
    rows = made_up.index_by_doc_id(model.score(odd_docs))
    assert rows.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        assert_unigram_columns(rows[doc_id], text, reference)
        expected = math.fsum(
            reference.score(trigram[:2], trigram[2]) for trigram in trigrams(text)
        )
        assert rows[doc_id]["score"] == pytest.approx(expected)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(["a b c a b d", "b c b", ""], float)
    for context in [("a", "b"), ("x", "b"), ("x", "y"), (None, None)]:
        probs = [
            10 ** reference.score(context, word)
            for word in [*reference.unigrams, "unseen"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_rare_word_counts_are_exact_and_split_contexts_remain_predictive(
    spark, tmp_path
):
    rng = random.Random(5)
    phrases = [
        f"{made_up.random_text(rng, 1)} the {made_up.random_text(rng, 1)}"
        for _ in range(60)
    ]
    texts = {doc_id: " ".join(rng.choices(phrases, k=20)) for doc_id in range(100)}
    held_out = {0: " ".join(rng.choices(phrases, k=40)) + " unseen"}
    held_out[1] = " ".join(rng.sample(held_out[0].split(), 121))
    config = ModelConfig(frequent_words=10, context_tokens=300, shard_tokens=2500)
    model = TrigramModel.train(
        made_up.create_documents_df(spark, texts), str(tmp_path), config
    )
    rows = made_up.index_by_doc_id(
        model.score(made_up.create_documents_df(spark, held_out))
    )
    for doc_id, text in held_out.items():
        assert_unigram_columns(
            rows[doc_id], text, ReferenceKneserNey(texts.values(), float)
        )
    assert (
        rows[0]["score"]
        > 0.7 * rows[0]["base_score"]
        > rows[1]["base_score"]
        > rows[1]["score"]
    )


def assert_scores_match_across_layouts(spark, output_dir, *configs):
    rng = random.Random(6)
    words, weights = zip(*((f"w{rank}", 1 / rank) for rank in range(1, 1500)))
    texts = {
        doc_id: " ".join(rng.choices(words, weights, k=50)) for doc_id in range(120)
    }
    training = {doc_id: text for doc_id, text in texts.items() if doc_id % 4 != 0}
    texts |= {200: "w1 unseen w1 w2 unheard unseen", 201: ""}
    reference = ReferenceKneserNey(training.values(), quantised)
    results = []
    for i, config in enumerate(configs):
        model = TrigramModel.train(
            made_up.create_documents_df(spark, training), f"{output_dir}/{i}", config
        )
        results.append(
            made_up.index_by_doc_id(
                model.score(made_up.create_documents_df(spark, texts))
            )
        )
    assert all(rows == results[0] for rows in results)
    for doc_id, text in texts.items():
        expected = math.fsum(
            reference.score(trigram[:2], trigram[2]) for trigram in trigrams(text)
        )
        assert results[0][doc_id]["score"] == pytest.approx(expected)


def test_scores_are_independent_of_context_splitting(spark, tmp_path):
    split_config = ModelConfig(context_tokens=40, shard_tokens=700)
    assert_scores_match_across_layouts(spark, tmp_path, ModelConfig(), split_config)


def test_scores_are_independent_of_frequent_word_count(spark, tmp_path):
    few_words_config = ModelConfig(frequent_words=1, shard_tokens=700)
    split_config = ModelConfig(frequent_words=30, context_tokens=100, shard_tokens=700)
    assert_scores_match_across_layouts(
        spark, tmp_path, ModelConfig(), few_words_config, split_config
    )


def test_scores_are_independent_of_shuffle_stage_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    assert [parcels.count_shuffle_stages(buckets) for buckets in (1, 3, 4, 9, 10)] == [
        1,
        1,
        2,
        2,
        3,
    ]
    seven_shard_config = ModelConfig(
        frequent_words=30, context_tokens=100, shard_tokens=700
    )
    assert_scores_match_across_layouts(
        spark, tmp_path, ModelConfig(), seven_shard_config
    )


@pytest.fixture
def peak_shuffle_share(spark, tmp_path_factory, monkeypatch):
    """Return a function that runs `job` and reports its peak fraction of shuffle bytes on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())
    receive = parcels.receive
    snapshot_dir = tmp_path_factory.mktemp("listings")

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in local_dirs:
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file.name] = file.stat().st_size
        return sizes

    def measure(job):
        existing_files = get_shuffle_file_sizes()

        def receive_with_snapshot(batches, dtype):
            sizes = {
                name: size
                for name, size in get_shuffle_file_sizes().items()
                if name not in existing_files
            }
            (snapshot_dir / uuid.uuid4().hex).write_text(json.dumps(sizes))
            return receive(batches, dtype)

        monkeypatch.setattr(parcels, "receive", receive_with_snapshot)
        job()
        snapshots = [json.loads(file.read_text()) for file in snapshot_dir.iterdir()]
        written_sizes = {
            name: size for sizes in snapshots for name, size in sizes.items()
        }
        return max(sum(sizes.values()) for sizes in snapshots) / sum(
            written_sizes.values()
        )

    return measure


@pytest.fixture(scope="module")
def even_docs(spark):
    rng = random.Random(7)
    rows = [(doc_id, made_up.random_text(rng, 99)) for doc_id in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def test_scoring_cleans_up_shuffle_files_incrementally(
    even_docs, tmp_path, peak_shuffle_share
):
    model = TrigramModel.train(
        even_docs, str(tmp_path), ModelConfig(shard_tokens=20_000)
    )
    assert peak_shuffle_share(lambda: model.score(even_docs).collect()) < 0.6


def test_training_with_two_shuffle_stages_cleans_up_shuffle_files_incrementally(
    even_docs, tmp_path, monkeypatch, peak_shuffle_share
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    config = ModelConfig(shard_tokens=7500)
    assert (
        peak_shuffle_share(lambda: TrigramModel.train(even_docs, str(tmp_path), config))
        < 0.6
    )


def test_large_vocabulary_is_broadcast_once_each_for_training_and_scoring(
    spark, tmp_path, monkeypatch
):
    broadcast = SparkContext.broadcast
    broadcast_types = []

    def record_broadcast(sc, value):
        broadcast_types.append(type(value))
        return broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    docs = made_up.create_documents_df(
        spark, {1: " ".join(f"w{rank}" for rank in range(100_000))}
    )
    assert (
        TrigramModel.train(docs, str(tmp_path)).score(docs).first()["n_known"]
        == 100_001
    )
    assert len(broadcast_types) == 2


def test_handles_empty_training_corpus(spark, no_docs, tmp_path):
    model = TrigramModel.train(no_docs, str(tmp_path))
    row = model.score(made_up.create_documents_df(spark, {1: "two words"})).first()
    assert (model.train_tokens, *row) == (0, 1, 3, 0, 0.0, 0.0, 1.0)
    assert model.score(no_docs).count() == 0


NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**63 - 1)
)


@settings(database=None, deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trips_values_and_finds_successors(numbers, extra_queries):
    values = np.sort(np.array(numbers, np.int64))
    queries = np.array(numbers + extra_queries, np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(queries).tolist()
        == np.searchsorted(values, queries).tolist()
    )


@settings(database=None, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_exactly_the_encoded_nodes(nodes):
    nodes = sorted(nodes)
    level = TrieLevel(TrieLevel.encode(*np.array(nodes, np.int64).reshape(-1, 2).T, 6))
    queries = [(parent, label) for parent in range(-1, 6) for label in range(-1, 25)]
    expected = [nodes.index(node) if node in nodes else -1 for node in queries]
    assert level.find(*np.array(queries).T).tolist() == expected
