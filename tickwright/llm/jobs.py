"""Jobs that run each operator on the full tables in a data directory with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    fingerprints,
    importance,
    mixing,
    pieces,
    repeats,
    search,
    token_store,
)
from tickwright.llm.corpus import in_fold, read_corpus, filter_by_ids
from tickwright.llm.language_model import TrigramModel
from tickwright.llm.minhash import SimilarityConfig
from tickwright.llm.near_duplicates import near_duplicate_groups
from tickwright.llm.toxicity import detect_toxicity
from tickwright.sources.scratch import new_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(
    spark: SparkSession, data_dir: str, fraction: float = fingerprints.FRACTION
) -> DataFrame:
    """Fingerprint each document by keeping the lowest `fraction` of its shingle hashes."""
    return fingerprints.fingerprint_documents(read_corpus(spark, data_dir), fraction)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the `k` nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = search.quantise(read_corpus(spark, data_dir, "embeddings"))
    return search.BitSlicedIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply importance resampling with the documents labelled high quality as the target.

    The sampling fraction is the fraction of labels that are high quality. If there are no labels,
    all documents are kept.
    """
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    is_high_quality = F.col("quality") == 1
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    return importance.resample(
        docs, filter_by_ids(docs, labels.filter(is_high_quality)), fraction
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the token ids and decoded text."""
    model = pieces.PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    token_ids = F.col("token_ids")
    return pieces.encode_documents(read_corpus(spark, data_dir), model).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model with one of seven folds held out, then score all documents."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(7, 2)
    model = TrigramModel.train(
        docs.filter(~held_out), output or new_scratch_folder(spark, "trigram-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document stats and an output hash."""
    docs = read_corpus(spark, data_dir)
    return repeats.remove_repeated_bytes(docs, repeats.find_repeats(docs)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with one of five folds held out, then score all documents."""
    held_out = in_fold(5, 0)
    train_labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return detect_toxicity(read_corpus(spark, data_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, then read back and checksum their tokens."""
    output_dir = output or new_scratch_folder(spark, "tokens")
    vocab_path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_corpus(spark, data_dir), output_dir, vocab_path, END_OF_DOCUMENT_ID
    )
    return token_store.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents, keeping the first in each cluster.

    Two documents match if the Jaccard similarity of their 5-word shingles is at least `threshold`.
    """
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(threshold)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus of the same size with near-uniform source weights, one row per draw."""
    mixture = mixing.mix_sources(read_corpus(spark, data_dir))
    return mixture.draws.withColumn("exponent", F.lit(mixture.exponent))
