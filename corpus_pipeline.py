"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema. Each stage's output is checkpointed to shared storage, so losing an executor requires
recomputing at most the current stage.

Every stage drops rows with a null id, deduplicates by id, treats null text as empty, passes extra
columns through, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import mixing, pieces, repeats
from tickwright.llm.corpus import (
    deduplicate_by_key,
    read_corpus,
    filter_by_ids,
    exclude_ids,
)
from tickwright.llm.jobs import PIECE_MODEL, tokenizer_path
from tickwright.llm.near_duplicates import drop_near_duplicates
from tickwright.llm.toxicity import detect_toxicity
from tickwright.session import configure
from tickwright.sources.scratch import stage, workspace

# Upsampling would reintroduce duplicates, so sources are balanced by downsampling just enough to
# reach the target entropy. Nothing is dropped if they are already balanced.
MIXTURE = mixing.MixtureTarget(entropy=0.95, max_epochs=1.0, budget=None)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier trained on the labels in `sf_dir`."""
    docs = deduplicate_by_key(docs)
    predictions_df = detect_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return exclude_ids(docs, predictions_df.filter("rejected"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, plus all documents with no words."""
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of 100+ bytes, dropping fully duplicated documents."""
    configure(spark)
    deduplicated_df = repeats.remove_repeated_text(docs, repeats.find_repeats(docs))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources according to `MIXTURE`. Documents with no words are never sampled."""
    configure(spark)
    docs = deduplicate_by_key(docs)
    return filter_by_ids(docs, mixing.mix_sources(docs, MIXTURE).draws)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `token_ids` and the token count, `n_tokens`.

    `round_trips` indicates whether decoding the ids reproduces the text. Input columns with any of
    these three names are overwritten.
    """
    configure(spark)
    model = pieces.PieceModel.load(tokenizer_path(PIECE_MODEL))
    text = F.coalesce("text", F.lit(""))
    # Store the intermediate struct in `text` to avoid column name collisions.
    encoded = pieces.round_trip(text, model).withField("raw", text)
    output_columns = {
        "token_ids": F.col("text.token_ids"),
        "n_tokens": F.size("text.token_ids").cast("long"),
        "round_trips": F.col("text.decoded") == F.col("text.raw"),
    }
    return (
        deduplicate_by_key(docs)
        .withColumn("text", encoded)
        .withColumns(output_columns)
        .drop("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", level_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in the data directory `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_transform) = STAGES
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir), scratch)
        return stage(final_transform(spark, docs, sf_dir))
