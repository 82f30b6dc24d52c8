import random

import pytest
from pyspark.sql import functions as F

from tests.llm import made_up
from tickwright.llm import fingerprints
from tickwright.llm.fingerprints import (
    containment,
    merge,
    estimate_jaccard,
    compute_sketch,
)


def test_sketch_contains_all_shingle_hashes_below_threshold(
    odd_docs, odd_texts, capsys
):
    full_rows = made_up.index_by_doc_id(
        fingerprints.fingerprint_documents(odd_docs, fraction=1)
    )
    scaled_df = fingerprints.fingerprint_documents(odd_docs)
    scaled_rows = made_up.index_by_doc_id(scaled_df)
    assert scaled_rows.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        words = (text or "").encode().split()
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        hashes = full_rows[doc_id]["sketch"]
        assert len(hashes) == len(shingles) and hashes == sorted(hashes)
        below_threshold = [value for value in hashes if value < 2**60]
        assert scaled_rows[doc_id]["sketch"] == (below_threshold or hashes[:1])
    scaled_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_containment_detects_short_text_within_long_text(spark):
    rng = random.Random(9)
    shared_text = made_up.random_text(rng, 1500)
    unique_text = made_up.random_text(rng, 500)
    df = spark.createDataFrame(
        [
            (
                f"{unique_text} {shared_text}",
                f"{made_up.random_text(rng, 80_000)} {shared_text}",
            )
        ]
    )
    short, long = F.col("short"), F.col("long")
    sketches_df = df.select(
        compute_sketch(df[0]).alias("short"), compute_sketch(df[1]).alias("long")
    )
    estimates_df = sketches_df.select(
        containment(short, long),
        containment(long, short),
        estimate_jaccard(short, long),
    )
    assert list(estimates_df.first()) == pytest.approx([0.75, 0.018, 0.018], rel=0.2)


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    words = made_up.random_words(random.Random(10), 900)
    rows = [
        (1, " ".join(words[:504])),
        (1, " ".join(words[500:])),
        (2, " ".join(words)),
    ]
    df = spark.createDataFrame(rows, "group int, text string")
    df = df.withColumn("sketch", compute_sketch(df.text))
    first, second, full_sketch = df.toArrow()["sketch"].to_pylist()
    assert df.select(merge(F.lit(first), F.lit(second))).first()[0] == full_sketch
    merged = fingerprints.merge_sketches(df, "group").collect()
    assert sorted(merged) == [
        (group, value) for group in (1, 2) for value in full_sketch
    ]


def test_unrelated_short_texts_have_zero_similarity(spark):
    left, right = F.col("one"), F.col("other")
    pairs_df = spark.range(200).select(
        compute_sketch(F.format_string("note %d", "id")).alias("one"),
        compute_sketch(F.format_string("memo %d", "id")).alias("other"),
    )
    rows = pairs_df.select(
        left, estimate_jaccard(left, right), containment(left, left)
    ).collect()
    assert len({tuple(hashes) for hashes, _, _ in rows}) == 200
    for hashes, jaccard, self_containment in rows:
        assert (jaccard, self_containment) == (0, 1 if hashes[0] < 2**60 else None)


def test_merge_keeps_hash_above_threshold_only_if_minimum(spark):
    large_hash = 2**61
    rows = [
        (1, [large_hash + 1]),
        (1, [large_hash]),
        (2, [large_hash]),
        (2, [3, 5]),
        (3, []),
    ]
    df = spark.createDataFrame(rows, "group int, sketch array<long>")
    merged = fingerprints.merge_sketches(df, "group").collect()
    assert sorted(merged) == [(1, large_hash), (2, 3), (2, 5)]
    pairs_df = df.groupBy("group").agg(
        F.min("sketch").alias("a"), F.max("sketch").alias("b")
    )
    merged = pairs_df.select("group", merge(F.col("a"), F.col("b"))).collect()
    assert dict(merged) == {1: [large_hash], 2: [3, 5], 3: []}


def test_handles_empty_sketches_and_empty_input(spark, no_docs):
    empty = compute_sketch(F.lit(None).cast("string"))
    non_empty = compute_sketch(F.lit("word"), fraction=1)
    metrics = [
        estimate_jaccard(empty, empty),
        estimate_jaccard(empty, non_empty),
        containment(empty, non_empty),
    ]
    row = spark.range(1).select(fingerprints.format_sketch(empty), *metrics).first()
    assert list(row) == ["0:", 1.0, 0.0, None]
    assert fingerprints.fingerprint_documents(no_docs).count() == 0
