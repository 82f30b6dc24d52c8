"""Tests that micro-batch cost scales with batch size rather than accumulated history."""

from decimal import Decimal
from functools import partial

import pytest

from tests.odd_market import write_table
from tests.support import at
from tickwright.operators.indicator_table import apply_load
from tickwright.sources.inputs import read_input
from tickwright.sources.table import Table
from tickwright.streaming import feed, notices, prices, quotes

SYMBOLS = [f"S{i}" for i in range(8)]
BATCH_SECONDS = 120


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that builds equal-sized batches by ID, each with one late-arriving row."""

    def make_batches(batch_ids: range, table: str = "ticks"):
        rows = []
        for batch_id in batch_ids:
            seconds = range(batch_id * BATCH_SECONDS, (batch_id + 1) * BATCH_SECONDS)
            events = [(symbol, second) for second in seconds for symbol in SYMBOLS]
            for offset, (symbol, second) in enumerate(
                [*events, ("S0", seconds[0] - 89.5)]
            ):
                row_id, ts = batch_id * 10**4 + offset, at(second)
                tick = {
                    "seq": row_id,
                    "ts": ts,
                    "price": Decimal(9 + offset % 7),
                    "volume": 1,
                }
                quote = {
                    "quote_id": row_id,
                    "session_id": 1,
                    "quoted_at": ts,
                    "raw_price": 9.0,
                }
                rows.append(tick | quote | {"symbol": symbol, "pct_change": Decimal(2)})
        write_table(tmp_path / f"batch-{batch_ids[0]}", table, rows)
        return read_input(spark, str(tmp_path / f"batch-{batch_ids[0]}"), table)

    return make_batches


def count_scanned_rows(df) -> int:
    """Execute `df` and return the total number of rows output by its Parquet scans."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.toArrow()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    scans = [leaf for leaf in leaves if "parquet" in leaf.nodeName()]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "step",
    [
        feed.pass_on_new_ticks,
        feed.update_slot_stats,
        feed.update_runs,
        prices.update_minute_bars,
        notices.update_digests,
        quotes.update_changes,
        apply_load,
    ],
)
def test_rows_scanned_per_batch_stay_bounded(
    spark, deliver, tmp_path, monkeypatch, step
):
    table = "feed_quotes" if step is quotes.update_changes else "ticks"
    if step is quotes.update_changes:
        instruments = [(symbol, "", 9.0) for symbol in SYMBOLS]
        instruments = spark.createDataFrame(
            instruments, ["symbol", "name", "start_price"]
        )
        step = partial(step, instruments=instruments.coalesce(1))
    elif step is notices.update_digests:
        watchlists = spark.range(1).selectExpr(
            "id AS watchlist_id", "array('S0', 'S1') AS symbols"
        )
        step = partial(step, watchlists=watchlists)
    output_dir = str(tmp_path / "output")
    original_read = Table.read

    def measure_rows_scanned(batch_id: int) -> int:
        counts = []

        def read_and_count(self, matching=None):
            df = original_read(self, matching)
            counts.append(count_scanned_rows(df))
            return df

        with monkeypatch.context() as patched:
            patched.setattr(Table, "read", read_and_count)
            step(deliver(range(batch_id, batch_id + 1), table), output_dir)
        return sum(counts)

    step(deliver(range(2), table), output_dir)
    baseline = measure_rows_scanned(2)
    step(deliver(range(3, 19), table), output_dir)
    assert 0 < measure_rows_scanned(19) <= 1.5 * baseline


def test_report_storage_stays_bounded_across_batches(deliver, tmp_path):
    output_dir, sizes = tmp_path / "output", []
    for batch_id in range(40):
        ticks = deliver(range(batch_id, batch_id + 1)).select(
            "symbol", "ts", "seq", "price"
        )
        prices.update_reports(ticks, str(output_dir))
        sizes.append(sum(file.stat().st_size for file in output_dir.rglob("*.parquet")))
    assert max(sizes) <= 1.2 * sizes[0]
