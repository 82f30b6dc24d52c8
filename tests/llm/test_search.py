import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tickwright.llm import bit_slices, search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


def test_top_k_matches_brute_force_across_blocks(spark):
    rng = random.Random(11)
    valid = {
        3 * n - 60: [rng.randint(-300, 300) / 256 for _ in range(6)] for n in range(300)
    }
    valid |= {2**40 + n: [1.5] * 6 for n in range(90)}
    valid |= {1000: [], 1020: [0.0] * 6, 1040: [-0.5, 0.25], 1060: [2.0**20] * 9}
    invalid = {1: None, 2: [None] * 6, 20: [math.nan], 40: [-math.inf], 80: [2.0**100]}
    rows = [*valid.items(), *invalid.items(), (None, [1.0]), (0, valid[0])]
    vectors = search.quantise(
        spark.createDataFrame([(*row, "", "") for row in rows], EMBEDDINGS_SCHEMA)
    )
    index = search.BitSlicedIndex.build(vectors, block_rows=150)
    actual = index.search(
        vectors.filter("vec_id % 20 = 0"), k=7, block_queries=10
    ).collect()

    quantised = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid.items()
    }
    expected = []
    for query_id in sorted(vec_id for vec_id in quantised if vec_id % 20 == 0):
        neg_scores = [
            (-sum(a * b for a, b in zip(quantised[query_id], v)), i)
            for i, v in quantised.items()
        ]
        top_k = sorted(entry for entry in neg_scores if entry[1] != query_id)[:7]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_search_handles_fewer_than_k_rows_and_empty_input(spark):
    embeddings_df = spark.createDataFrame(
        [(0, [1.0], "", ""), (1, [-0.01], "", "")], EMBEDDINGS_SCHEMA
    )
    for df, expected in [
        (embeddings_df, [(0, 1, 1, -64), (1, 1, 0, -64)]),
        (embeddings_df.limit(0), []),
    ]:
        vectors = search.quantise(df)
        actual = search.BitSlicedIndex.build(vectors).search(vectors, 20)
        assert sorted(actual.collect()) == expected


VALUES = st.integers(-3, 3) | st.integers(-(2**29), 2**29)


@settings(database=None, deadline=None)
@given(
    arrays(np.int64, st.tuples(st.integers(1, 140), st.just(4)), elements=VALUES),
    arrays(np.int64, (3, 4), elements=VALUES),
    st.integers(1, 9),
)
def test_bitmap_arithmetic_equals_integer_arithmetic(rows, weights, k):
    constants, sums = bit_slices.WeightedSums(*bit_slices.slice_attributes(rows))(
        weights
    )
    query_idx, row_idx = bit_slices.top_rows(
        sums, bit_slices.to_bitmaps(np.ones((3, len(rows)), bool)), k
    )
    scores = weights @ rows.T
    assert (
        row_idx.tolist()
        == np.sort(np.argsort(-scores, kind="stable")[:, :k]).ravel().tolist()
    )
    values = constants[query_idx] + bit_slices.values_at(sums, query_idx, row_idx)
    assert np.array_equal(values, scores[query_idx, row_idx])
