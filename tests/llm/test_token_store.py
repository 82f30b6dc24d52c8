import io
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm import made_up
from tickwright.llm import seekable, token_store
from tickwright.llm.batch_tokenizer import BatchTokenizer


def test_store_round_trips_and_decompresses_only_requested_documents(
    spark, odd_docs, odd_texts, tokenizer_dir, tmp_path
):
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    store_dir = tmp_path / "with space"
    manifest = token_store.write_tokens(
        odd_docs, str(store_dir), tokenizer_path, 2, file_tokens=2000
    ).collect()
    (store_dir / "tokens-of-a-lost-attempt.zst").write_bytes(b"made up for the test")
    rows = made_up.index_by_doc_id(token_store.read_tokens(spark, str(store_dir)))
    assert rows.keys() == odd_texts.keys() and len(manifest) > 2
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id in sorted(odd_texts):
        ids = [
            *reference_tokenizer.encode(
                odd_texts[doc_id] or "", add_special_tokens=False
            ).ids,
            2,
        ]
        tokens = np.array(ids, "<u4").tobytes()
        assert list(rows[doc_id].values()) == [doc_id, offset, tokens, len(ids)]
        offset += len(ids)

    # Simulate corruption by flipping a bit in the first document's only token ID.
    first_file = store_dir / min(manifest, key=lambda row: row["start"])["file"]
    corrupted = bytearray(first_file.read_bytes())
    corrupted[9] ^= 1
    first_file.write_bytes(corrupted)
    requested_df = spark.createDataFrame(
        [(n,) for n in (70, 70, 2**62, 71, -99, None)], "doc_id long"
    )
    actual = made_up.index_by_doc_id(
        token_store.read_tokens(spark, str(store_dir), requested_df)
    )
    assert actual == {doc_id: rows[doc_id] for doc_id in (70, 2**62)}
    with pytest.raises(PythonException, match="document -7 fails its checksum"):
        token_store.read_tokens(spark, str(store_dir)).collect()


def test_empty_store_returns_no_rows(spark, no_docs, tokenizer_dir, tmp_path):
    token_store.write_tokens(
        no_docs, str(tmp_path), str(tokenizer_dir / "word_bpe_49k.json"), 2
    )
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0


def test_frames_are_zstd_compatible_and_truncated_file_is_rejected():
    sink = pa.BufferOutputStream()
    seekable.write_frames(
        sink, [(5, np.array([1, 70_000])), (9, np.array([3]))], id_bytes=4
    )
    data = sink.getvalue()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert np.frombuffer(zstd_reader.read(), "<u4").tolist() == [1, 70_000, 3]
    with pytest.raises(seekable.CorruptFileError):
        seekable.FrameReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(tokenizer_dir, name):
    rng = random.Random(15)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    basic_parts = [*"   \n,.", *made_up.SYLLABLES]
    edge_case_parts = [
        *basic_parts,
        *"\t'sS1<|>=İΣ",
        *map(chr, (0x1C, 0xA0, 0x301, 0x338)),
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=25))
        for parts in (basic_parts, edge_case_parts)
        for _ in range(1500)
    ]
    ids, offsets = BatchTokenizer(tokenizer_json).encode(pa.array(texts))
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
