"""Tests that streams match batch results regardless of batching, arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.odd_market import write_table
from tests.support import assert_same_rows, run_sql
from tickwright.catalog import STREAMING_JOBS
from tickwright.definitions import render_sql
from tickwright.operators.ingestion import SUMMARIES_LAYOUT
from tickwright.sources.inputs import MICRO_BATCH_FILES_SETTING

STREAMED_TABLES = ("ticks", "stream_batches", "feed_quotes", "tool_calls")
NUM_PARTS = 3

# Number of table commits per micro-batch for each streaming job that has a SQL definition.
COMMITS_PER_MICRO_BATCH = {
    "stream_calls_after_anomaly": 2,
    "stream_dedup": 1,
    "stream_feed_runs": 2,
    "stream_indicators": 2,
    "stream_live_prices": 1,
    "stream_minute_bars": 2,
    "stream_report": 1,
    "stream_tick_changes": 2,
    "stream_watchlist_alerts": 3,
    "stream_window_stats": 2,
}


class IncrementalSource:
    """A file source that receives the shuffled edge-case tables one part at a time."""

    def __init__(self, spark, tables, folder):
        self.spark, self.tables = spark, tables
        self.data_dir = folder / "input"
        self.output = folder / "output"
        for name in tables.keys() - set(STREAMED_TABLES):
            write_table(self.data_dir, name, tables[name])

    def deliver(self, part: int) -> None:
        for name in STREAMED_TABLES:
            write_table(self.data_dir, name, self.tables[name][part::NUM_PARTS], part)

    def run(self, name: str, **options):
        return STREAMING_JOBS[name](
            self.spark, str(self.data_dir), str(self.output), **options
        )

    def forget_last_micro_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        last_commit = max(self.output.glob("_checkpoints/*/commits/[0-9]*"))
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        last_commit.unlink()


@pytest.fixture
def feed(spark, odd_tables, tmp_path):
    spark.conf.set(MICRO_BATCH_FILES_SETTING, "1")
    yield IncrementalSource(spark, odd_tables, tmp_path)
    spark.conf.unset(MICRO_BATCH_FILES_SETTING)


@pytest.mark.parametrize("name", COMMITS_PER_MICRO_BATCH)
def test_stream_recovers_from_failed_and_replayed_micro_batches(
    feed, odd_dir, fail_commit, split_above, name
):
    split_above(400)
    feed.deliver(2)
    feed.deliver(0)
    fail_commit(2 * COMMITS_PER_MICRO_BATCH[name])
    with pytest.raises(StreamingQueryException, match="storage outage"):
        feed.run(name)
    feed.run(name)

    feed.forget_last_micro_batch()
    feed.deliver(1)
    assert_same_rows(feed.run(name), run_sql(render_sql(name), odd_dir))


def test_ingestion_does_not_depend_on_order_or_restarts(
    spark, feed, odd_tables, fail_commit
):
    batches = odd_tables["stream_batches"]
    feed.deliver(2)
    feed.deliver(0)
    fail_commit(8)
    with pytest.raises(StreamingQueryException, match="storage outage"):
        feed.run("stream_ingest")

    feed.deliver(1)
    assert_same_rows(
        feed.run("stream_ingest"), brute_force.build_serving_table(batches).values()
    )
    summaries = SUMMARIES_LAYOUT.at(spark, str(feed.output)).read()
    assert_same_rows(summaries, brute_force.summarise_batches(batches))


def test_each_anomalous_delivery_alerts_exactly_once(feed, odd_tables):
    feed.deliver(1)
    feed.run("stream_anomaly_alerts")
    feed.forget_last_micro_batch()
    feed.deliver(0)
    feed.deliver(2)

    expected = []
    for batch, position, record in brute_force.flatten_deliveries(
        odd_tables["stream_batches"]
    ):
        if record.verdict()["anomaly"]:
            tick = record.typed()
            symbol = "UNKNOWN" if tick["symbol"] is None else tick["symbol"]
            values = {name: tick[name] for name in ("ts", "pct_change", "price")}
            values |= {"symbol": symbol, "received_at": batch["received_at"]}
            expected.append(position | values)
    assert_same_rows(feed.run("stream_anomaly_alerts"), expected)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, feed, odd_dir
):
    feed.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(feed.run, "stream_live_prices", interval="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            feed.deliver(1)
            feed.deliver(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(render_sql("stream_live_prices"), odd_dir)
    )
