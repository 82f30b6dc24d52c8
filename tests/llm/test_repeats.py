import random

import numpy as np
import pytest

from tests.llm import made_up
from tickwright.llm import parcels, repeats, suffix_index
from tickwright.llm.suffix_arrays import SamplingConfig
from tickwright.llm.suffix_index import SuffixIndex


def brute_force_spans(texts, min_length):
    seen, spans_by_doc_id = set(), {}
    for doc_id in sorted(texts):
        raw, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(raw) - min_length + 1):
            window = raw[start : start + min_length]
            if window in seen and spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = start + min_length
            elif window in seen:
                spans.append({"start": start, "end": start + min_length})
            seen.add(window)
        if spans:
            spans_by_doc_id[doc_id] = spans
    return spans_by_doc_id


def get_spans_by_doc_id(df):
    return {doc_id: row["spans"] for doc_id, row in made_up.index_by_doc_id(df).items()}


@pytest.fixture(scope="module")
def odd_repeats(odd_docs):
    return repeats.find_repeats(odd_docs, shard_bytes=300_000)


def test_removed_bytes_match_brute_force(odd_docs, odd_texts, odd_repeats):
    expected = brute_force_spans(odd_texts, 100)
    rows = made_up.index_by_doc_id(repeats.remove_repeated_bytes(odd_docs, odd_repeats))
    assert rows.keys() == odd_texts.keys() and len(expected) > 5
    for doc_id, text in odd_texts.items():
        raw = bytearray((text or "").encode())
        assert rows[doc_id]["n_bytes"] == len(raw)
        assert rows[doc_id]["spans"] == expected.get(doc_id, [])
        for span in reversed(expected.get(doc_id, [])):
            del raw[span["start"] : span["end"]]
        assert rows[doc_id]["kept"] == raw


def test_text_removal_preserves_character_boundaries_and_columns(
    odd_docs, odd_texts, odd_repeats
):
    trimmed_df = repeats.remove_repeated_text(odd_docs, odd_repeats)
    rows = made_up.index_by_doc_id(trimmed_df)
    spans = brute_force_spans(odd_texts, 100)
    assert trimmed_df.columns == odd_docs.columns
    (duplicate_id,) = odd_texts.keys() - rows.keys()
    assert odd_texts[duplicate_id] == odd_texts[duplicate_id - 70]
    assert all(
        rows[doc_id]["text"] == odd_texts[doc_id] for doc_id in odd_texts.keys() - spans
    )
    assert any((row["text"] or "").endswith("ũè. ") for row in rows.values())


def test_incremental_index_handles_failed_commits_and_skewed_seeds(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    sampling = SamplingConfig(min_length=16, depth=8)
    texts = {
        doc_id: "".join(
            rng.choices(["a", "b", "\x00", "a common line"], [9, 9, 2, 1], k=60)
        )
        for doc_id in rng.sample(range(1000), 90)
    }
    docs = made_up.create_documents_df(spark, texts)
    ids = list(texts)
    batches = [
        docs.filter(docs.doc_id.isin(ids[start : start + 30])) for start in (0, 30, 60)
    ]
    index = SuffixIndex.create(spark, str(tmp_path), 2, sampling, shard_bytes=1)
    index.add(batches[0])

    def fail_before_commit(matches, output_dir):
        matches.count()
        raise OSError("storage outage made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(suffix_index, "store", fail_before_commit)
        index.add(batches[2])
    index = SuffixIndex(spark, str(tmp_path))
    index.add(batches[1])
    index.add(batches[2])
    assert index.levels() == [range(0, 2), range(2, 3)]
    heads = parcels.unpack(
        (tmp_path / "level-0-2/shard-0").read_bytes(), sampling.entry
    )["head"]
    assert len(heads) > 20 and np.all(heads[:-1] < heads[1:])

    expected = brute_force_spans(texts, 16)
    # Simulate skew by duplicating one seed's matches until they overflow their bucket.
    matches = index.matches()
    hot_seed = matches.groupBy("seed").count().orderBy("count").tail(1)[0]["seed"]
    duplicates_df = matches.filter(matches.seed == hot_seed).selectExpr(
        "*", "explode(sequence(1, 200))"
    )
    matches = matches.union(duplicates_df.drop("col"))
    spans_df = repeats.find_repeated_spans(
        docs, matches, sampling, bucket_matches=matches.count() // 6
    )
    assert get_spans_by_doc_id(spans_df) == expected
    latest_spans = get_spans_by_doc_id(
        repeats.find_repeated_spans(docs, index.matches(since=2), sampling)
    )
    assert all(latest_spans.get(doc_id) == expected.get(doc_id) for doc_id in ids[60:])


def test_empty_corpus_has_no_repeats(no_docs):
    spans_df = repeats.find_repeats(no_docs)
    assert repeats.remove_repeated_bytes(no_docs, spans_df).count() == 0
    assert repeats.remove_repeated_text(no_docs, spans_df).count() == 0
