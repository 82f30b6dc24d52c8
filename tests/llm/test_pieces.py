import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import made_up
from tickwright.llm import pieces


@pytest.fixture(scope="module")
def library(piece_model_file):
    return SentencePieceProcessor(model_file=piece_model_file)


@pytest.fixture(scope="module")
def model(piece_model_file):
    return pieces.PieceModel.load(piece_model_file)


@pytest.fixture(scope="module")
def backtracker(model):
    return pieces.BacktrackingEncoder(model)


def test_document_round_trip_matches_sentencepiece(
    odd_docs, odd_texts, no_docs, model, library
):
    rows = made_up.index_by_doc_id(pieces.encode_documents(odd_docs, model))
    assert rows.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        ids = library.encode(text or "")
        assert (rows[doc_id]["token_ids"], rows[doc_id]["decoded"]) == (
            ids,
            library.decode(ids),
        )
    assert pieces.encode_documents(no_docs, model).count() == 0


def test_encoding_random_pieces_matches_sentencepiece(spark, model, library):
    rng = random.Random(13)
    fragments = [*model.ids, *["  ", "\n", "🦩"] * 1000]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    encoded = df.select(pieces.encode(df.text, model)).toArrow()[0].to_pylist()
    assert encoded == library.encode(texts)


@settings(database=None, deadline=None, max_examples=500)
@given(st.text(" aeinst=-é🦩", min_size=1) | st.text(" .", min_size=1))
def test_backtracking_encoder_matches_merge_based_bpe(backtracker, library, text):
    assert backtracker.ids(" " + text) == library.encode(text)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(14)
    candidate_ids = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids[" the"],
        model.ids["  "],
        *range(3, 300, 5),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(3000)
    ]
    rows = [(ids,) for ids in [*id_sequences, None, [None, -1, 10**6]]]
    df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = df.select(pieces.decode(df.ids, model)).toArrow()[0].to_pylist()
    assert decoded == [library.decode(ids) for ids in [*id_sequences, [], [0, 0, 0]]]
