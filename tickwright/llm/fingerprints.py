"""FracMinHash document sketches, implemented with built-in Spark SQL functions only.

A sketch keeps every shingle hash in the lowest `fraction` of the hash range (Broder, "On the
resemblance and containment of documents", 1997). Unlike a fixed-size sketch, it grows with the
text, so it can detect a short text contained in a very long one. Sketches are also mergeable:
the sketch of a union of shingle sets can be computed from their individual sketches.

A very short text may have no hash within the threshold. It keeps its minimum hash instead;
otherwise all such texts would share the same fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.corpus import WORD_PATTERN, select_texts

FRACTION = 1 / 8
SHINGLE_WORDS = 5


def fingerprint_documents(
    docs: DataFrame, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `sketch` and `estimated_shingles` for each document.

    Nulls and duplicates are handled as described in `corpus`.
    """
    sketches = select_texts(docs).select(
        "doc_id", compute_sketch(F.col("text"), fraction, shingle_words).alias("sketch")
    )
    return sketches.withColumn("estimated_shingles", F.size("sketch") / fraction)


def compute_sketch(
    text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sampled 63-bit word shingle hashes of `text`, deduplicated and sorted ascending.

    A text with fewer than `shingle_words` words forms a single shingle. The sketch is empty only
    if the text is null or has no words.
    """

    def hash_shingles(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))
        hashes = F.transform(
            F.sequence(F.lit(0), last_start),
            lambda start: F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(words, start + offset) for offset in range(shingle_words))
                ),
                1,
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    hashes = _bind_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), hash_shingles
    )
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, fraction)))


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Downsample to a smaller `fraction`. Sketches are only comparable at the same fraction."""
    threshold = _hash_threshold(fraction)

    def sample_hashes(all_hashes: Column) -> Column:
        return _bind_once(
            F.greatest(threshold, F.array_min(all_hashes)),
            lambda bound: _filter_hashes_up_to(all_hashes, bound),
        )

    return _bind_once(hashes, sample_hashes)


def merge(*sketches: Column, fraction: float = FRACTION) -> Column:
    """Merge `sketches`, all built with `fraction`, into the sketch of their combined shingles."""
    return F.sort_array(
        F.array_distinct(downsample_sketch(F.concat(*sketches), fraction))
    )


def merge_sketches(
    sketches: DataFrame, *keys: str, fraction: float = FRACTION
) -> DataFrame:
    """Merge the `sketch` column by `keys`, returning one row per `hash` as groups may be huge."""
    sampled = F.explode(
        _filter_hashes_up_to(F.col("sketch"), _hash_threshold(fraction))
    ).alias("hash")
    min_hashes = sketches.groupBy(*keys).agg(F.min(F.array_min("sketch")).alias("hash"))
    return (
        sketches.select(*keys, sampled)
        .union(min_hashes.dropna(subset="hash"))
        .distinct()
    )


def containment(query: Column, reference: Column, fraction: float = FRACTION) -> Column:
    """Estimate the proportion of the shingles in `query` that also occur in `reference`.

    Returns null if `query` has no hash in the lowest `fraction`, the only range `reference` covers.
    """
    sampled = _filter_hashes_up_to(query, _hash_threshold(fraction))
    return F.try_divide(F.size(F.array_intersect(sampled, reference)), F.size(sampled))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Identical sketches score 1.0, even if both are empty."""
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def format_sketch(hashes: Column) -> Column:
    """Format a sketch as its size, a colon and 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.concat_ws(":", F.size(hashes), F.array_join(hex_hashes, ""))


def _hash_threshold(fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return F.lit(int(fraction * 2**63) - 1)


def _filter_hashes_up_to(hashes: Column, bound: Column) -> Column:
    return F.filter(hashes, lambda value: value <= bound)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if nested lambdas reference it."""
    return F.transform(F.array(value), body)[0]
