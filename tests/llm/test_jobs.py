"""Validate jobs on sample data against reference SQL, tokenizer libraries and held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.made_up import index_by_doc_id
from tests.llm.test_repeats import brute_force_spans
from tickwright.llm import definitions, jobs


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def labels(data_dir):
    return pq.read_table(f"{data_dir}/labels.parquet").drop_null().to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_embeddings, definitions.NEAREST_EMBEDDINGS),
        (jobs.near_duplicates, definitions.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["nearest_embeddings", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).fetchall()
    assert sorted(job(spark, data_dir).collect()) == sorted(expected)


def test_round_trip_digests_match_sentencepiece(
    spark, data_dir, texts, piece_model_file
):
    tokenizer = SentencePieceProcessor(model_file=piece_model_file)
    encoded = zip(texts, tokenizer.encode(list(texts.values())))
    assert sorted(jobs.piece_round_trip(spark, data_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_token_files_match_reference_tokenizer(spark, data_dir, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(jobs.token_files(spark, data_dir).collect()) == expected


def test_suffix_dedup_matches_brute_force(spark, data_dir, texts):
    rows = index_by_doc_id(jobs.suffix_dedup(spark, data_dir))
    expected = brute_force_spans(texts, 100)
    for doc_id in texts:
        lengths = [span["end"] - span["start"] for span in expected.get(doc_id, [])]
        assert (rows[doc_id]["n_removed"], rows[doc_id]["n_spans"]) == (
            sum(lengths),
            len(lengths),
        )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    scores = jobs.language_model_scores(spark, data_dir).toPandas()
    held_out = scores[scores["held_out"]]
    training = scores[~scores["held_out"]]
    assert set(scores["train_tokens"]) == {
        training["n_tokens"].sum(),
        training["n_known"].sum(),
    }
    assert held_out["score"].sum() > held_out["base_score"].sum()


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, data_dir, labels):
    rows = index_by_doc_id(jobs.toxicity_scores(spark, data_dir))
    held_out = [label for label in labels if rows[label["doc_id"]]["held_out"]]
    is_correct = [
        rows[label["doc_id"]]["predicted"] == label["toxic"] for label in held_out
    ]
    assert np.mean(is_correct) > 0.95


def test_quality_sample_prefers_high_quality_documents(spark, data_dir, labels):
    rows = index_by_doc_id(jobs.quality_sample(spark, data_dir))
    low_quality_rate, high_quality_rate = (
        np.mean(
            [
                rows[label["doc_id"]]["selected"]
                for label in labels
                if label["quality"] == quality
            ]
        )
        for quality in (0, 1)
    )
    assert low_quality_rate < 0.5 and high_quality_rate > 0.95
