"""Toxicity scores from a convolutional classifier, with thresholds calibrated by language.

Scores depend only on the text. The language determines the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small
from tickwright.llm import minhash, shared_files
from tickwright.llm.arrays import iter_chunks
from tickwright.llm.corpus import select_texts
from tickwright.llm.text_cnn import TextCnnConfig, EncodedTexts, TextCnn
from tickwright.sources.files import qualify_path
from tickwright.sources.scratch import stage, workspace

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 2**25
DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
# Penalty, in misclassifications, for each 0.1 that a threshold deviates from the default.
_ERRORS_PER_TENTH = 1
_CHUNK_BYTES = 2**19
_DEDUP_HASHES = 8


@dataclass(frozen=True)
class Classifier:
    """A trained model's config and the shared storage URI from which tasks map its weights."""

    uri: str
    architecture: TextCnnConfig = TextCnnConfig()


def detect_toxicity(
    docs: DataFrame, labels: DataFrame, config: TextCnnConfig = TextCnnConfig()
) -> DataFrame:
    """Train on `labels` and classify all `docs`.

    Returns `doc_id`, `lang`, `score`, `threshold` and `rejected`.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document is
    labelled toxic if any of its labels is 1. Null and empty texts are scored normally. A null
    `lang` forms its own group, and languages without labels use the default threshold. If there
    are no labels, nothing is rejected. See the `corpus` module for other edge cases.
    """
    corpus = select_texts(docs, "lang")
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("toxic").cast("int").alias("toxic"))
    with workspace(docs.sparkSession, "toxicity") as model_dir:
        scored = stage(
            score_texts(corpus, train_classifier(corpus, labels, model_dir, config))
        )
    thresholds = calibrate_thresholds(scored.join(labels, "doc_id"))
    thresholds = broadcast_if_small(thresholds.withColumnRenamed("lang", "of"))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scored.join(
        thresholds, F.col("lang").eqNullSafe(F.col("of")), "left"
    ).select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def train_classifier(
    corpus: DataFrame,
    labels: DataFrame,
    model_dir: str,
    config: TextCnnConfig = TextCnnConfig(),
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Classifier:
    """Train a classifier on a random sample of labelled, untruncated texts from `select_texts`.

    Expects one label per document. Training runs in a single task, so the sample is capped at
    `sample_rows` documents and `sample_bytes` bytes. That task writes the weights to `model_dir`,
    which must be on shared storage.
    """
    spark = corpus.sparkSession
    uri = f"{qualify_path(spark, model_dir)}/weights"
    sample_order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    sizes = corpus.select("doc_id", F.octet_length("text").alias("size"))
    sampled_labels = (
        sizes.filter(F.col("size") <= sample_bytes)
        .join(labels, "doc_id")
        .orderBy(*sample_order)
        .limit(sample_rows)
        .withColumn("so_far", F.sum("size").over(Window.orderBy(*sample_order)))
        .filter(F.col("so_far") <= sample_bytes)
        .select("doc_id", "toxic")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets, model = [], [], TextCnn(config)
        labelled_batches = (batch.drop_null() for batch in batches)
        for chunk in _drop_near_duplicates(iter_chunks(labelled_batches, _CHUNK_BYTES)):
            examples += EncodedTexts.of(chunk["text"], config).split()
            targets += chunk["toxic"].to_pylist()
        model.fit(examples, np.array(targets, np.int64))
        with shared_files.create(uri) as file:
            file.write(model.flat)
        yield pa.record_batch({"examples": [len(examples)]})

    sample = corpus.select("doc_id", "text").join(
        F.broadcast(stage(sampled_labels)), "doc_id"
    )
    # Add an unlabelled placeholder row so the task runs even if the sample is empty.
    sample = sample.union(
        spark.range(1, numPartitions=1).select("id", F.lit(""), F.lit(None))
    )
    sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(
        fit_partition, "examples long"
    ).collect()
    return Classifier(uri, config)


def score_texts(corpus: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace the non-null `text` column with a toxicity `score` between 0 and 1."""
    passthrough_schema = corpus.drop("text", "score").schema

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextCnn(
            classifier.architecture, shared_files.read_buffer(classifier.uri)
        )
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            scores = model.scores(EncodedTexts.of(chunk["text"], model.architecture))
            yield chunk.select(passthrough_schema.names).append_column(
                "score", pa.array(scores)
            )

    return corpus.mapInArrow(
        score_partition, passthrough_schema[:].add("score", "double")
    )


def calibrate_thresholds(labelled_scores: DataFrame) -> DataFrame:
    """Find the `score` threshold per `lang` that minimises errors against `toxic`, using all rows.

    A penalty on the distance from the default threshold regularises the result.
    """
    histogram = labelled_scores.groupBy(
        "lang", "toxic", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
    ).count()
    step = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_misclassified = (F.col("level") >= F.col("step")) != (F.col("toxic") == 1)
    threshold = F.col("step") / _THRESHOLD_STEPS
    cost = F.col("errors") + 10 * _ERRORS_PER_TENTH * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return (
        histogram.withColumn("step", step)
        .groupBy("lang", "step")
        .agg(F.sum(is_misclassified.cast("int") * F.col("count")).alias("errors"))
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, "step")).alias("threshold"))
    )


def _drop_near_duplicates(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop near-duplicates of earlier texts with the same label, using MinHash.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as toxic.
    """
    seen: set[tuple[int, int]] = set()
    for chunk in chunks:
        shingles = minhash.shingle_sets(
            chunk["text"], minhash.SimilarityConfig.shingle_words
        )
        signatures = minhash.signatures(*shingles, _DEDUP_HASHES).tolist()
        keep_mask = []
        for signature, label in zip(signatures, chunk["toxic"].to_pylist()):
            dedup_keys = {(value, label) for value in signature}
            keep_mask.append(2 * len(dedup_keys & seen) < len(dedup_keys))
            seen |= dedup_keys
        if any(keep_mask):
            yield chunk.filter(keep_mask)
