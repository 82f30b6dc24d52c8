"""Corpus table schemas, and the null and duplicate handling shared by all operators.

* Rows with a null id are dropped.
* Rows are deduplicated by id. If duplicates differ, the row with the greatest text is kept.
* Null text is treated as an empty string.
* Columns that an operator does not reference have no effect on it, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small
from tickwright.session import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return the row with the maximum `order_col` value for each non-null `key`.

    Keys are checked for duplicates first to avoid shuffling a table that has none.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(order_col, F.to_json(row_struct)))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols`, deduplicated by `doc_id`."""
    return deduplicate_by_key(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *extra_cols)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids`."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a decimal string, modulo `n_folds`, is `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def deterministic_uniform(*keys: Column | str, seed: int) -> Column:
    """Hash `keys` and `seed` to a uniform value in (0, 1) that is stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52
