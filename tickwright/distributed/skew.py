"""Skewed key detection and joins that handle skew without overloading a task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwright.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.tickwright.groupRows"
DEFAULT_GROUP_ROWS = 50_000

# Caps the broadcast list of skewed keys. Any key ranked below this limit holds under 1/100,000
# of the rows, which is no more than a typical task processes.
MAX_SKEWED_KEYS = 100_000
MAX_SALTS = 16_384
COUNTING_BUCKETS = 1024
MAX_BROADCAST_BYTES = 32 * 2**20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have before it is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, capped for broadcast, or None if no skew."""
    skewed_keys_df = _collect_skewed_keys(rows, keys, F.count("*"))
    return None if skewed_keys_df is None else skewed_keys_df.select(*keys)


def build_skewed_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching skewed keys, with some false positives, or None if no skew.

    Use this for high-cardinality keys, where `find_skewed_keys` would shuffle every key. Rows are
    counted per hash bucket, and a skewed key pushes its bucket's count above the average.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(COUNTING_BUCKETS))
    counts = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(counts.values()) / COUNTING_BUCKETS + get_max_group_rows(
        rows.sparkSession
    )
    skewed_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def _collect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], load: Column
) -> DataFrame | None:
    skewed_keys = (
        rows.groupBy(*keys)
        .agg(load.alias("key_rows"))
        .filter(F.col("key_rows") > get_max_group_rows(rows.sparkSession))
        .orderBy(F.desc("key_rows"), *keys)
        .limit(MAX_SKEWED_KEYS)
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(skewed_keys) if len(skewed_keys) else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input with a flat schema, and add a broadcast hint if it is small enough.

    A larger input is shuffled. Since that shuffle feeds the join directly, adaptive query
    execution can split its skewed partitions.
    """
    df = materialize(df)
    return F.broadcast(df) if _is_broadcastable(df) else df


def dimension_join(
    rows: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `rows` to a stored dimension table, choosing the strategy by its size.

    `dim_df` must have a flat schema. A small table is broadcast, so `rows` is neither counted nor
    shuffled. A larger one falls back to `salted_join`.
    """
    if _is_broadcastable(dim_df):
        return rows.join(F.broadcast(dim_df), list(join_keys), how)
    return salted_join(
        rows, dim_df, join_keys, spread_by=spread_by, how=how, weigh=weigh
    )


def _is_broadcastable(df: DataFrame) -> bool:
    string_cols = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    fixed_bytes = F.lit(8 * (len(df.columns) + 1))
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    weigh: DataFrame | None = None,
    load: Column | None = None,
) -> DataFrame:
    """Inner or left join `rows` to a large `right_df`, salting any join keys skewed in `rows`.

    Rows with a skewed key are salted by the hash of `spread_by`, and only the matching rows of
    `right_df` are replicated; without skew this is a plain join. Key frequencies are counted
    eagerly. Pass `weigh` to count them on a cheaper DataFrame with a similar key distribution.
    If a key also has many rows in `right_df`, the `load` aggregate should estimate its output row
    count. `weigh` and `load` affect load balancing but never the result.
    """
    load = F.count("*") if load is None else load
    skewed_keys_df = _collect_skewed_keys(
        rows if weigh is None else weigh, join_keys, load
    )
    if skewed_keys_df is None:
        return rows.join(right_df, list(join_keys), how)
    salt_count = F.least(
        F.ceil(F.col("key_rows") / get_max_group_rows(rows.sparkSession)),
        F.lit(MAX_SALTS),
    )
    skewed_keys_df = F.broadcast(
        skewed_keys_df.select(*join_keys, salt_count.alias("_salts"))
    )
    key_salt_count = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so they can be spread across all salts.
    null_salt_count = F.when(reduce(or_, map(F.isnull, join_keys)), MAX_SALTS)
    salted_df = rows.join(skewed_keys_df, list(join_keys), "left").withColumn(
        "_salt",
        F.pmod(F.xxhash64(*spread_by), null_salt_count.otherwise(key_salt_count)),
    )
    replicated_df = right_df.join(skewed_keys_df, list(join_keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), key_salt_count - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
