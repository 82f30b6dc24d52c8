"""Verify that results do not change when tasks fail and are retried."""

import random
import uuid
from contextlib import contextmanager
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm import made_up
from tickwright.llm import parcels, repeats, shared_files, token_store, toxicity
from tickwright.llm.jobs import WORD_TOKENIZER
from tickwright.llm.language_model import ModelConfig, TrigramModel
from tickwright.llm.text_cnn import TextCnnConfig

RECORD_DTYPE = np.dtype([("bucket", "<u4"), ("number", "<i8")])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(21)
    passages = [made_up.random_text(rng, 40) for _ in range(5)]
    rows = [(n, f"{made_up.random_text(rng, 30)} {passages[n % 5]}") for n in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


@pytest.fixture
def assert_survives(monkeypatch, tmp_path):
    """Return a function that compares `job(output_dir)` with and without injected task failures.

    Tasks that write files fail on their first attempt: even partitions after writing their first
    file, odd partitions while writing it.
    """
    original_create = shared_files.create
    failure_marker_dir = tmp_path / "losses"
    failure_marker_dir.mkdir()

    def inject_failure(parity: int) -> None:
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2 == parity:
            (failure_marker_dir / uuid.uuid4().hex).touch()
            raise OSError("loss of a task made up for the test")

    @contextmanager
    def failing_create(uri):
        with original_create(uri) as file:
            yield file
            inject_failure(parity=1)
        inject_failure(parity=0)

    def assert_recovers(job) -> None:
        expected = made_up.index_by_doc_id(job(str(tmp_path / "calm")))
        monkeypatch.setattr(shared_files, "create", failing_create)
        assert made_up.index_by_doc_id(job(str(tmp_path / "troubled"))) == expected
        assert expected and any(failure_marker_dir.iterdir())

    return assert_recovers


def test_token_files_from_failed_tasks_are_ignored(
    spark, docs, tokenizer_dir, assert_survives
):
    def round_trip(output_dir):
        token_store.write_tokens(
            docs, output_dir, str(tokenizer_dir / WORD_TOKENIZER), 2, 2000
        )
        return token_store.read_tokens(spark, output_dir)

    assert_survives(round_trip)


def test_model_shards_are_rewritten_on_retry(docs, assert_survives):
    config = ModelConfig(shard_tokens=1000)
    assert_survives(
        lambda output_dir: TrigramModel.train(docs, output_dir, config).score(docs)
    )


def test_index_levels_are_rewritten_on_retry(docs, assert_survives):
    assert_survives(lambda _: repeats.find_repeats(docs, batches=2, shard_bytes=8000))


def test_classifier_training_is_deterministic_on_retry(docs, assert_survives):
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic")
    config, docs = TextCnnConfig(table_rows=2**12, steps=20), docs.withColumn(
        "lang", F.lit("en")
    )
    assert_survives(lambda _: toxicity.detect_toxicity(docs, labels, config))


def test_record_routing_is_independent_of_row_order(spark):
    def produce_records(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield parcels.records(RECORD_DTYPE, number=numbers, bucket=numbers % 64)

    def get_routes(sort_order):
        sorted_df = spark.range(600, numPartitions=3).sortWithinPartitions(sort_order)
        payloads_df = sorted_df.mapInArrow(
            partial(parcels._emit_payloads, produce_records, 16),
            parcels._PAYLOAD_SCHEMA,
        )
        return {
            number: (address, lane)
            for address, lane, payload in payloads_df.collect()
            for number in parcels.unpack(payload, RECORD_DTYPE)["number"].tolist()
        }

    ascending_routes = get_routes(F.asc("id"))
    assert ascending_routes == get_routes(F.desc("id"))
    assert len(ascending_routes) == 600 and len(set(ascending_routes.values())) == 12
