"""Decode, validate and classify tick records. These steps never raise on malformed input."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import parse_iso
from tickwright.functions.moves import ANOMALY_THRESHOLD_PCT, is_anomaly
from tickwright.functions.strict_json import (
    JsonField,
    with_pushdown_barrier,
    with_json_fields,
)
from tickwright.operators.publishing import DEFAULT_SOURCE

UNKNOWN_SYMBOL = "UNKNOWN"
TICK_FIELDS = (
    *("symbol", "name", "price", "price_change", "pct_change", "volume"),
    *("timestamp", "date", "hour", "source"),
)

# List every character, because Java regex matches an explicit list far faster than a union of ranges.
_ALPHABET = f"{string.ascii_letters}{string.digits}+/"
_CLEAN_BASE64 = rf"\A[{_ALPHABET}]*+={{0,2}}\z"
_NON_BASE64_CHAR = f"[^{_ALPHABET}=]"


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with its index `pos`, `data` and `partitionkey`."""
    batch_columns = ("batch_id", "shard", "received_at")
    return batches.select(
        *batch_columns, F.posexplode("records").alias("pos", "record")
    ).select(
        *batch_columns, "pos", "record.kinesis.data", "record.kinesis.partitionkey"
    )


def decode(batches: DataFrame, fields: Sequence[str] | None = TICK_FIELDS) -> DataFrame:
    """Explode batches, decode each record's JSON `body` and parse it using `with_parsed_tick`.

    `problem` names the first stage that fails: no_data, bad_base64, bad_utf8, bad_json or
    not_object.
    """
    data = F.col("data")
    decoded = (
        explode_batches(batches)
        # Distribute the records of large batches across tasks. Decoding costs far more than the shuffle.
        .repartition("batch_id", "pos")
        .withColumn(
            "_base64",
            F.coalesce(
                _clean_base64_or_null(data),
                _clean_base64_or_null(_strip_non_base64(data)),
            ),
        )
        .withColumn(
            "_bytes", with_pushdown_barrier(_decode_padded_base64(F.col("_base64")))
        )
        .withColumn("body", F.try_validate_utf8(F.col("_bytes").cast("string")))
    )
    decode_error = (
        F.when(data.isNull(), "no_data")
        .when(F.col("_bytes").isNull(), "bad_base64")
        .when(F.col("body").isNull(), "bad_utf8")
        .otherwise(F.col("problem"))
    )
    return (
        with_parsed_tick(decoded, fields)
        .withColumn("problem", decode_error)
        .drop("_base64", "_bytes")
    )


def with_parsed_tick(
    df: DataFrame, fields: Sequence[str] | None = TICK_FIELDS
) -> DataFrame:
    """Parse the JSON `body` into `fields` (all if None), `problem` and typed tick columns."""
    parse_error = F.when(~F.col("is_json"), "bad_json").when(
        F.col("fields").isNull(), "not_object"
    )
    typed_columns = {
        "problem": parse_error,
        **{
            name: JsonField.named(name).string()
            for name in ("symbol", "name", "source")
        },
        **{
            name: JsonField.named(name).number()
            for name in ("price", "price_change", "pct_change")
        },
        "volume": JsonField.named("volume").integer(),
        "ts": parse_iso(JsonField.named("timestamp").string()),
    }
    return (
        with_json_fields(df, "body", fields).withColumns(typed_columns).drop("is_json")
    )


def serving_rejection_reason() -> Column:
    """Return the reason a parsed record is rejected from the serving table, or null if valid."""
    return (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.coalesce("symbol", F.lit("")) == "", "unusable_symbol")
        .when(F.col("ts").isNull(), "unusable_timestamp")
        .when(F.col("price").isNull(), "unusable_price")
        .when(F.col("price_change").isNull(), "unusable_price_change")
        .when(F.col("pct_change").isNull(), "unusable_pct_change")
        .when(~JsonField.named("volume").is_present, "absent_volume")
    )


def serving_text_columns() -> dict[str, Column]:
    """Return the serving table's string columns, with defaults for missing fields."""
    return {
        "name": JsonField.named("name").string(if_absent=""),
        "tick_date": JsonField.named("date").string(if_absent=""),
        "tick_hour": JsonField.named("hour").string(if_absent=""),
        "source": JsonField.named("source").string(if_absent=DEFAULT_SOURCE),
    }


def classify_records(
    decoded: DataFrame, threshold: float = ANOMALY_THRESHOLD_PCT
) -> DataFrame:
    """Add the `archived`, `served` and `anomaly` flags, the `outcome` and any quarantine `reason`.

    The flags are independent of each other and of the outcome. A record is an error if its percent
    change cannot be checked or its alert cannot be formatted, even if the archive and serving
    table accept it.
    """
    timestamp = JsonField.named("timestamp")
    pct_change = JsonField.named("pct_change")
    is_timestamp_valid_for_key = (
        ~timestamp.is_present | timestamp.is_null | timestamp.is_string
    )
    error = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(pct_change.is_present & ~pct_change.is_number, "pct_change_not_a_number")
        .when(
            F.col("anomaly") & ~JsonField.named("price").is_number,
            "anomaly_price_not_a_number",
        )
    )
    return (
        decoded.withColumn(
            "anomaly", pct_change.is_number & is_anomaly(threshold=threshold)
        )
        .withColumns({"_error": error, "_unserved": serving_rejection_reason()})
        .withColumns(
            {
                "archived": F.col("problem").isNull() & is_timestamp_valid_for_key,
                "served": F.col("_unserved").isNull(),
                "outcome": F.when(F.col("_error").isNull(), "processed").otherwise(
                    "error"
                ),
                "reason": F.coalesce("_error", "_unserved"),
            }
        )
        .drop("_error", "_unserved")
    )


def build_alerts(classified: DataFrame) -> DataFrame:
    """Return one alert per delivery of an anomalous record. Supports streaming DataFrames."""
    symbol = F.coalesce("symbol", F.lit(UNKNOWN_SYMBOL))
    return classified.filter("anomaly").select(
        "batch_id",
        "pos",
        symbol.alias("symbol"),
        "ts",
        "pct_change",
        "price",
        "received_at",
    )


def _clean_base64_or_null(base64: Column) -> Column:
    return F.when(base64.rlike(_CLEAN_BASE64), base64)


def _strip_non_base64(base64: Column) -> Column:
    return F.regexp_replace(base64, _NON_BASE64_CHAR, "")


def _decode_padded_base64(base64: Column) -> Column:
    return F.when(
        F.octet_length(base64) % 4 == 0, F.try_to_binary(base64, F.lit("base64"))
    )
