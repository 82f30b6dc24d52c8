"""Data quality metrics for delivered batches: observed schema, rejected records and shard load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import HOUR_US, slot_start
from tickwright.functions.strict_json import JsonField
from tickwright.operators import decoding
from tickwright.sources.scratch import materialize

REQUIRED_FIELDS = (
    "symbol",
    "timestamp",
    "price",
    "price_change",
    "pct_change",
    "volume",
)


def profile_fields(batches: DataFrame) -> DataFrame:
    """Count records by day, field and JSON type, including missing required fields."""
    field_names = F.array_union(F.map_keys("fields"), F.lit(list(REQUIRED_FIELDS)))
    field = JsonField(F.col("fields")[F.col("field_name")])
    profile = materialize(
        decoding.decode(batches, fields=None)
        .filter(F.col("problem").isNull())
        .withColumn("field_name", F.explode(field_names))
        .groupBy(
            F.to_date("received_at").alias("received_day"),
            "field_name",
            field.json_type().alias("json_type"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )
    # Every record is counted once per required field, so any required field gives the daily total.
    # With one row per calendar day, the result is small enough to broadcast.
    daily_totals = (
        profile.filter(F.col("field_name") == REQUIRED_FIELDS[0])
        .groupBy("received_day")
        .agg(F.sum("record_count").alias("records"))
    )
    return profile.join(F.broadcast(daily_totals), "received_day").select(
        *("received_day", "field_name", "json_type", "record_count"),
        (F.col("record_count") / F.col("records")).alias("share"),
        "first_batch_id",
    )


def count_rejections_by_reason(batches: DataFrame) -> DataFrame:
    """Count quarantined records by day and reason, with the first one's batch ID and position."""
    return (
        decoding.classify_records(decoding.decode(batches))
        .filter(F.col("reason").isNotNull())
        .groupBy(F.to_date("received_at").alias("received_day"), "reason")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~F.col("archived") & ~F.col("served")).alias("stored_nowhere"),
            F.min(F.struct("batch_id", "pos")).alias("first"),
        )
        .withColumns(
            {"first_batch_id": F.col("first.batch_id"), "first_pos": F.col("first.pos")}
        )
        .drop("first")
    )


def compute_shard_loads(batches: DataFrame) -> DataFrame:
    """Compute batch, record, byte and redelivery counts and the top partition key per shard-hour."""
    group_keys = ["shard", "hour_start"]
    hour = slot_start("received_at", HOUR_US).alias("hour_start")
    records = decoding.explode_batches(batches).select("*", hour)

    partition_key = F.col("partitionkey")
    top_key = F.min(
        F.when(
            partition_key.isNotNull(),
            F.struct((-F.col("records")).alias("minus"), partition_key),
        )
    )
    traffic = (
        records.groupBy(*group_keys, partition_key)
        .agg(
            F.count("*").alias("records"),
            F.count("data").alias("payloads"),
            F.sum(F.octet_length("data")).alias("bytes"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("payloads").alias("payloads"),
            F.sum("bytes").alias("data_bytes"),
            top_key.alias("top"),
        )
    )
    # Redeliveries are total payloads minus first deliveries. Group by hash to avoid shuffling payloads.
    first_deliveries = (
        records.filter(F.col("data").isNotNull())
        .groupBy(F.unhex(F.sha2("data", 256)))
        .agg(*(F.min_by(name, "batch_id").alias(name) for name in group_keys))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("firsts"))
    )
    return (
        batches.groupBy("shard", hour)
        .agg(F.count("*").alias("batches"))
        .join(traffic, group_keys, "left")
        .join(first_deliveries, group_keys, "left")
        .select(
            *(*group_keys, "batches", "record_count", "data_bytes"),
            (F.col("payloads") - F.coalesce("firsts", F.lit(0))).alias("redelivered"),
            F.col("top.partitionkey").alias("top_key"),
            (-F.col("top.minus")).alias("top_key_records"),
        )
        .fillna(0)
    )
