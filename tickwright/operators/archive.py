"""Read, replay, reconcile and compact the raw archive.

`objects` has one row per stored object: object_key, written_at and the JSON text body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import parse_iso
from tickwright.operators import decoding
from tickwright.operators.history import deduplicate_ticks
from tickwright.operators.ingestion import SERVING_COLUMNS
from tickwright.sources.table import TableSpec, Table

# `hour` is the folder's YYYY-MM-DD-HH, or 'other' for keys outside the hour folders.
COMPACTED_LAYOUT = TableSpec(
    "compacted_archive",
    "object_key string, written_at timestamp, body string, hour string",
    partition_by=("hour",),
    sort_by=("object_key",),
)

_HOUR_FOLDER = r"\Araw/year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/"
_OTHER_FOLDER = "other"


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain exactly the source objects."""


def read_ticks(objects: DataFrame) -> DataFrame:
    """Parse each object into a typed tick with its folder hour; set `problem` if it is invalid."""
    return decoding.with_parsed_tick(objects).select(
        "object_key",
        parse_iso(_format_hour_folder("$1-$2-$3T$4:00:00")).alias("folder_hour"),
        *(
            "problem",
            "symbol",
            "ts",
            "price",
            "price_change",
            "pct_change",
            "volume",
            "source",
        ),
    )


def validate_objects(objects: DataFrame) -> DataFrame:
    """Convert objects to serving rows; invalid ones get a rejection `reason` and keep `body`."""
    return (
        decoding.with_parsed_tick(objects)
        .withColumns(
            {
                **decoding.serving_text_columns(),
                "reason": decoding.serving_rejection_reason(),
            }
        )
        .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        .select("object_key", "written_at", *SERVING_COLUMNS, "reason", "body")
    )


def get_rejected_objects(validated: DataFrame) -> DataFrame:
    """Return the objects that failed validation and are excluded from replay."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select("object_key", "written_at", "body", "reason")


def replay(validated: DataFrame) -> DataFrame:
    """Rebuild the serving table, keeping each tick's latest write and counting its `copies`."""
    value_columns = [name for name in SERVING_COLUMNS if name not in ("symbol", "ts")]
    latest = F.max_by(
        F.struct(*value_columns, "object_key"), F.struct("written_at", "object_key")
    )
    return (
        validated.filter(F.col("reason").isNull())
        .groupBy("symbol", "ts")
        .agg(latest.alias("winner"), F.count("*").alias("copies"))
        .select("symbol", "ts", "winner.*", "copies")
    )


def reconcile(replayed: DataFrame, writes: DataFrame) -> DataFrame:
    """Return ticks that differ between the archive and the serving table on archived days."""

    def select_with_prefix(ticks: DataFrame, prefix: str) -> DataFrame:
        renames = {"price": f"{prefix}_price", "volume": f"{prefix}_volume"}
        return ticks.select("symbol", "ts", *renames).withColumnsRenamed(renames)

    # Safe to broadcast: at most one row per calendar day.
    days = F.broadcast(replayed.select(F.to_date("ts").alias("archive_day")).distinct())
    serving_ticks = deduplicate_ticks(
        writes.join(days, F.to_date("ts") == F.col("archive_day"), "left_semi")
    )
    same_price = F.col("archive_price") == F.col("serving_price")
    same_volume = F.col("archive_volume").eqNullSafe(F.col("serving_volume"))
    mismatch_type = (
        F.when(F.col("serving_price").isNull(), "only_archive")
        .when(F.col("archive_price").isNull(), "only_serving")
        .when(~(same_price & same_volume), "differs")
    )
    return (
        select_with_prefix(replayed, "archive")
        .join(select_with_prefix(serving_ticks, "serving"), ["symbol", "ts"], "full")
        .select(
            *("symbol", "ts", mismatch_type.alias("finding")),
            *("archive_price", "serving_price", "archive_volume", "serving_volume"),
        )
        .filter(F.col("finding").isNotNull())
    )


def compact(objects: DataFrame, output_dir: str) -> Table:
    """Compact objects into a few files per hour; publish only if row count and checksum match."""

    def verify_fingerprint(written: DataFrame) -> None:
        expected = _fingerprint(objects)
        actual = _fingerprint(written)
        if actual != expected:
            raise CompactionError(
                f"the source has {expected} but the compacted files {actual}"
            )

    table = COMPACTED_LAYOUT.at(objects.sparkSession, output_dir)
    table.replace(
        objects.withColumn("hour", _format_hour_folder("$1-$2-$3-$4")),
        check=verify_fingerprint,
    )
    return table


def build_manifest(compacted: Table) -> DataFrame:
    """Return object statistics and the file count for each folder of a compacted archive."""
    return (
        compacted.read()
        .withColumn("file", F.input_file_name())
        .groupBy(_format_hour_folder("$0").alias("folder"))
        .agg(
            F.count("*").alias("objects"),
            F.sum(F.octet_length("body")).alias("body_bytes"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
            F.max("written_at").alias("last_written"),
            F.count_distinct("file").cast("int").alias("files"),
        )
    )


def _format_hour_folder(template: str) -> Column:
    """Fill `template` with the key's year, month, day and hour, or return 'other' if unmatched."""
    folder = F.regexp_substr("object_key", F.lit(_HOUR_FOLDER))
    return F.coalesce(
        F.regexp_replace(folder, _HOUR_FOLDER, template), F.lit(_OTHER_FOLDER)
    )


def _fingerprint(objects: DataFrame) -> dict[str, int]:
    checksum = F.bit_xor(F.xxhash64("object_key", "written_at", "body"))
    return (
        objects.agg(F.count("*").alias("objects"), checksum.alias("checksum"))
        .first()
        .asDict()
    )
