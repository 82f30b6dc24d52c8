"""Tests for the publisher's side outputs, which the SQL definitions do not cover."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.odd_market import make_tick_json
from tests.support import assert_same_rows, records
from tickwright.operators import decoding
from tickwright.plans import publisher
from tickwright.sources.table import read_published


def test_published_records_decode_to_original_ticks(
    spark, odd_dir, odd_tables, tmp_path
):
    ticks = publisher.publish_ticks(spark, odd_dir, str(tmp_path), shards=3)
    messages = publisher.RECORDS.at(spark, str(tmp_path)).read()

    decoded = decoding.with_parsed_tick(
        messages.select("quote_id", F.col("value").alias("body"))
    )
    common_columns = [name for name in ticks.columns if name in decoded.columns]
    assert_same_rows(
        decoded.select(common_columns), records(ticks.select(common_columns))
    )

    shard_by_key = {}
    for message in records(messages):
        record = json.loads(message["value"])
        assert list(record) == list(json.loads(make_tick_json()))
        assert message["key"] == record["symbol"]
        assert (
            shard_by_key.setdefault(message["key"], message["shard"])
            == message["shard"]
        )

    rejected = records(read_published(spark, str(tmp_path), "rejected_quotes"))
    reasons = {"missing_price", "non_finite_price", "unlisted_symbol"}
    assert {quote["reason"] for quote in rejected} == reasons
    output_ids = sorted(quote["quote_id"] for quote in rejected + records(ticks))
    assert output_ids == sorted(
        {quote["quote_id"] for quote in odd_tables["feed_quotes"]}
    )


def test_alerts_match_session_anomaly_counts(spark, odd_dir, tmp_path):
    summaries = records(publisher.session_summary(spark, odd_dir, str(tmp_path)))
    alerts = records(read_published(spark, str(tmp_path), "session_alerts"))
    anomaly_counts = Counter(
        {summary["session_id"]: summary["anomalies"] for summary in summaries}
    )
    assert Counter(alert["session_id"] for alert in alerts) == anomaly_counts
    assert all(abs(alert["pct_change"]) > 1 for alert in alerts)
