"""Tests for decoding, classifying and storing stream records."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_market import delivery, make_tick_json, write_table, make_tick_rows
from tests.support import assert_same_rows, at, collect_by_key, records, run_sql
from tickwright.catalog import JOBS
from tickwright.definitions import render_sql
from tickwright.distributed import skew
from tickwright.operators import archive, signals, watchlists
from tickwright.operators.ingestion import (
    ALERTS_LAYOUT,
    ARCHIVE_LAYOUT,
    QUARANTINE_LAYOUT,
    SERVING_LAYOUT,
    SUMMARIES_LAYOUT,
    Ingestion,
    seed_serving,
    with_merge_actions,
)
from tickwright.plans import audits, consumer
from tickwright.sources.inputs import read_input
from tickwright.sources.table import read_published

# Deliberately malformed: unpaired surrogates as keys, which collide when encoded as UTF-8.
COLLIDING_KEYS = {"\ud800": 1, "\ud801": 2, "a": 3}


@pytest.fixture(scope="module")
def batches(odd_tables):
    return odd_tables["stream_batches"]


@pytest.fixture(scope="module")
def delivered(batches):
    return brute_force.flatten_deliveries(batches)


def test_decoding_matches_strict_parser(spark, odd_dir, delivered):
    expected = [
        record_key | {"problem": r.problem} | r.typed()
        for _, record_key, r in delivered
    ]
    error_codes = {"no_data", "bad_base64", "bad_utf8", "bad_json", "not_object", None}
    assert {row["problem"] for row in expected} == error_codes
    assert_same_rows(consumer.decode_records(spark, odd_dir), expected)


def test_decoding_fuzzed_records_matches_strict_parser(spark, tmp_path):
    # The corruption is synthetic, generated only for this test.
    rng = random.Random(11)
    surrogate_escapes = [r"\ud800", r"\udc00", r"\ud83e\udd9c", r"\\ud800"]
    overrides = [
        {},
        {"x": COLLIDING_KEYS},
        {"name": [COLLIDING_KEYS]},
        {"source": "{[", "price": [[]]},
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            token = rng.choice(
                ["", *'"\\{}[],:.+-eEZT0129 \t\n\x00é/', "null", "true", "\\u00e9"]
            )
            token = rng.choice(surrogate_escapes) if rng.random() < 0.2 else token
            text = text[:start] + token + text[start + rng.choice([0, 1, 1, 5]) :]
        return text

    raw_records = [
        delivery(corrupt(make_tick_json(**rng.choice(overrides)))) for _ in range(5000)
    ]
    for raw_record in raw_records[::5]:
        unpadded, padding, extra_padding = raw_record["kinesis"]["data"].partition("=")
        raw_record["kinesis"]["data"] = corrupt(unpadded) + padding + extra_padding
    batch = {"batch_id": 1, "shard": 0, "received_at": at(0), "records": raw_records}
    write_table(tmp_path, "stream_batches", [batch])

    delivered = brute_force.flatten_deliveries([batch])
    expected = [
        record_key | {"problem": r.problem} | r.typed()
        for _, record_key, r in delivered
    ]
    assert_same_rows(consumer.decode_records(spark, str(tmp_path)), expected)


def test_jobs_handle_colliding_keys_and_deep_nesting(spark, tmp_path):
    payloads = [
        make_tick_json(symbol="BEFORE"),
        make_tick_json(symbol="EXTRA", x=COLLIDING_KEYS),
        make_tick_json(symbol="KNOWN", name=COLLIDING_KEYS, timeframe=COLLIDING_KEYS),
        make_tick_json(symbol="TOP", **COLLIDING_KEYS),
        make_tick_json(symbol="DEEP", name=None).replace("null", "[" * 900 + "]" * 900),
        make_tick_json(symbol="AFTER", pct_change=2),
    ]
    batch = {
        "batch_id": 1,
        "shard": 0,
        "received_at": at(0),
        "records": list(map(delivery, payloads)),
    }
    call = {"question_id": 1, "called_at": at(0), "tool_name": "get_live_price"}
    objects = [
        {"object_key": f"{i}", "written_at": at(0), "body": p}
        for i, p in enumerate(payloads)
    ]
    calls = [
        call | {"call_id": i, "tool_input": payload}
        for i, payload in enumerate(payloads)
    ]
    tables = {
        "stream_batches": [batch],
        "archive_objects": objects,
        "tool_calls": calls,
    }
    for name, rows in (tables | {"ticks": [], "watchlists": []}).items():
        write_table(tmp_path, name, rows)

    def collect_column(job: str, column: str) -> list:
        return sorted(row[column] for row in JOBS[job](spark, str(tmp_path)).collect())

    for job in (
        "decode_records",
        "archive_read",
        "stream_ingest",
        "tool_call_dispatch",
    ):
        assert collect_column(job, "symbol") == [
            "AFTER",
            "BEFORE",
            "DEEP",
            "EXTRA",
            "KNOWN",
            "TOP",
        ]
    assert collect_column("record_outcomes", "outcome") == ["processed"] * 6
    assert collect_column("ingest_batches", "served") == [6]
    assert collect_column("stream_anomaly_alerts", "symbol") == ["AFTER"]
    assert {"array", "object"} < set(
        collect_column("payload_field_profile", "json_type")
    )


def test_classifies_records_and_quarantines_invalid_payloads(
    spark, odd_dir, delivered, tmp_path
):
    outcomes_df = consumer.record_outcomes(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        outcomes_df, [record_key | r.verdict() for _, record_key, r in delivered]
    )

    quarantine_df = QUARANTINE_LAYOUT.at(spark, str(tmp_path)).read()
    assert quarantine_df.filter("reason IS NULL").isEmpty()
    assert_same_rows(
        quarantine_df.select("batch_id", "pos", "data"),
        [
            record_key
            | {
                "data": brute_force.get_kinesis_data(
                    batch["records"][record_key["pos"]]
                )
            }
            for batch, record_key, record in delivered
            if record.verdict()["outcome"] == "error" or not record.verdict()["served"]
        ],
    )


def test_distinguishes_missing_null_and_numeric_string_fields(spark, tmp_path):
    # Each case is (payload, (archived, served, anomaly, outcome)).
    cases = [
        (make_tick_json(pct_change=0.3), (True, True, False, "processed")),
        (make_tick_json(pct_change=1.5), (True, True, True, "processed")),
        (make_tick_json(pct_change=-1.0), (True, True, False, "processed")),
        (make_tick_json(without=["pct_change"]), (True, False, False, "processed")),
        (make_tick_json(pct_change=None), (True, False, False, "error")),
        (make_tick_json(pct_change="1.5"), (True, True, False, "error")),
        (make_tick_json(without=["price"]), (True, False, False, "processed")),
        (make_tick_json(without=["price"], pct_change=2), (True, False, True, "error")),
        (make_tick_json(price="9.5", pct_change=2), (True, True, True, "error")),
        (make_tick_json(without=["volume"]), (True, False, False, "processed")),
        (make_tick_json(volume=None), (True, True, False, "processed")),
        (make_tick_json(timestamp=1767225600), (False, False, False, "processed")),
        ("[1, 2]", (False, False, False, "error")),
    ]
    raw_records = [delivery(payload) for payload, _ in cases]
    batch = {"batch_id": 1, "shard": 0, "received_at": at(0), "records": raw_records}
    write_table(tmp_path, "stream_batches", [batch])
    outcomes_df = (
        consumer.record_outcomes(spark, str(tmp_path))
        .orderBy("pos")
        .drop("batch_id", "pos")
    )
    assert list(map(tuple, outcomes_df.collect())) == [
        expected for _, expected in cases
    ]


def test_rerun_completes_partially_failed_ingestion(
    spark, odd_dir, batches, delivered, tmp_path, fail_commit
):
    output_dir = str(tmp_path)
    fail_commit(4)
    with pytest.raises(OSError):
        consumer.ingest_batches(spark, odd_dir, output_dir)
    assert not SUMMARIES_LAYOUT.at(spark, output_dir).exists()
    archived_rows = records(ARCHIVE_LAYOUT.at(spark, output_dir).read())

    summaries_df = consumer.ingest_batches(spark, odd_dir, output_dir)
    assert_same_rows(summaries_df, brute_force.summarise_batches(batches))
    assert_same_rows(ARCHIVE_LAYOUT.at(spark, output_dir).read(), archived_rows)
    assert_same_rows(
        SERVING_LAYOUT.at(spark, output_dir).read().drop("seed_seq", "trade_day"),
        brute_force.build_serving_table(batches).values(),
    )
    assert_same_rows(
        ALERTS_LAYOUT.at(spark, output_dir).read().select("batch_id", "pos"),
        [
            record_key
            for _, record_key, record in delivered
            if record.verdict()["anomaly"]
        ],
    )

    files_before_rerun = set(tmp_path.rglob("*"))
    consumer.ingest_batches(spark, odd_dir, output_dir)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_archive_keeps_latest_record_per_key(
    spark, odd_dir, batches, delivered, tmp_path
):
    expected = {}
    for batch, record_key, record in delivered:
        if record.verdict()["archived"]:
            received_at = batch["received_at"]
            symbol = record.text("symbol")
            timestamp = record.text("timestamp") or f"{received_at.isoformat()}+00:00"
            safe_timestamp = re.sub("[:+.]", "-", timestamp)
            filename = (
                f"{'UNKNOWN' if symbol is None else symbol}_{safe_timestamp}.json"
            )
            key = f"raw/{received_at:year=%Y/month=%m/day=%d/hour=%H}/{filename}"
            expected[key] = {"object_key": key, **record_key, "body": record.fields}

    consumer.archive_write(spark, odd_dir, str(tmp_path))
    actual = collect_by_key(
        consumer.archive_write(spark, odd_dir, str(tmp_path)), "object_key"
    )
    assert spark.read.json(str(tmp_path / "archive")).count() == len(expected)
    assert {
        key: row | {"body": json.loads(row["body"])} for key, row in actual.items()
    } == expected
    assert list(tmp_path.glob("archive/*/year=2026/month=03/day=24/hour=00/*.json"))

    replayed_df = archive.replay(
        archive.validate_objects(ARCHIVE_LAYOUT.at(spark, str(tmp_path)).read())
    )
    tick_keys = {tuple(row) for row in replayed_df.select("symbol", "ts").collect()}
    assert tick_keys == brute_force.build_serving_table(batches).keys()


def test_upsert_replaces_whole_rows_and_is_idempotent(
    spark, odd_dir, odd_tables, tmp_path
):
    seeded = brute_force.get_latest_ticks(odd_tables["ticks"])
    served = brute_force.build_serving_table(odd_tables["stream_batches"])
    # Stream records must take precedence even when written before the seed rows.
    early_batches_df = read_input(spark, odd_dir, "stream_batches").filter("shard = 0")
    Ingestion(early_batches_df, str(tmp_path)).serve()
    for _ in range(2):
        merged_df = consumer.serving_upsert(spark, odd_dir, str(tmp_path))
        expected = [
            {name: row.get(name) for name in merged_df.columns}
            | {
                "action": (
                    ("replaced" if key in seeded else "inserted")
                    if key in served
                    else "kept"
                )
            }
            for key, row in (seeded | served).items()
        ]
        assert len({row["action"] for row in expected}) == 3
        assert_same_rows(merged_df, expected)


@pytest.mark.parametrize("rewrites", [0, 5000])
def test_seeding_shuffles_each_tick_once_even_with_hot_key(
    spark, tmp_path, split_above, shuffled_rows, rewrites
):
    split_above(1000)
    ticks = make_tick_rows(A=[5.0] * 10_000)
    updates = [ticks[0] | {"seq": 10**6 + i} for i in range(rewrites)]
    write_table(tmp_path, "ticks", ticks + updates)
    df = read_input(spark, str(tmp_path), "ticks")
    output_dir = str(tmp_path / "output")
    assert (
        len(ticks)
        <= sum(shuffled_rows(lambda: seed_serving(df, output_dir)))
        < 1.2 * len(ticks)
    )

    actual = (
        SERVING_LAYOUT.at(spark, output_dir).read().select("ts", "seed_seq").collect()
    )
    assert sorted(actual) == sorted(
        {row["ts"]: row["seq"] for row in ticks + updates}.items()
    )


def test_merge_action_lookup_is_limited_to_days_with_stream_records(
    spark, tmp_path, monkeypatch, shuffled_joins, shuffled_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    ticks = [
        row | {"ts": at(3600 * hour)}
        for hour, row in enumerate(make_tick_rows(A=[5.0] * 1000))
    ]
    write_table(tmp_path, "ticks", ticks)
    ticks_df = read_input(spark, str(tmp_path), "ticks")
    for updated_seqs in ([], [ticks[0]["seq"], ticks[-1]["seq"]]):
        serving_df = ticks_df.withColumn(
            "batch_id", F.when(F.col("seq").isin(updated_seqs), 1)
        )
        actions_df = with_merge_actions(serving_df, ticks_df).select("action")
        assert sum(shuffled_rows(actions_df.collect)) < len(ticks) / 10
        expected = Counter(
            kept=len(ticks) - len(updated_seqs), replaced=len(updated_seqs)
        )
        assert Counter(row.action for row in actions_df.collect()) == expected


def test_ranking_changes_match_full_recompute_of_merged_table(
    spark, odd_dir, odd_tables, tmp_path, fail_commit
):
    fail_commit(4)
    with pytest.raises(OSError):
        consumer.batches_to_ranking(spark, odd_dir, str(tmp_path))
    changes_df = consumer.batches_to_ranking(spark, odd_dir, str(tmp_path))

    merged_ticks = brute_force.get_latest_ticks(odd_tables["ticks"])
    merged_ticks |= brute_force.build_serving_table(odd_tables["stream_batches"])
    ticks_df = spark.createDataFrame(
        [(*key, float(row["price"])) for key, row in merged_ticks.items()],
        "symbol string, ts timestamp, price double",
    )
    reports_df = signals.reports(ticks_df)
    assert_same_rows(
        read_published(spark, str(tmp_path), "reports"), records(reports_df)
    )
    after_df = watchlists.rank_by_confidence(
        read_input(spark, odd_dir, "watchlists"), reports_df
    ).drop("rsi")
    assert_same_rows(changes_df.select(after_df.columns), records(after_df))

    before_rows = run_sql(
        "SELECT watchlist_id, pos, place AS place_before, short_term AS short_term_before "
        f"FROM ({render_sql('watchlist_compare')})",
        odd_dir,
    )
    assert_same_rows(changes_df.select(*before_rows[0]), before_rows)


def test_tool_results_reflect_newly_ingested_data(spark, tmp_path):
    # Synthetic tool calls.
    requests = [
        ("get_live_price", {"symbol": "pair"}),
        ("get_price_history", {"symbol": "pair", "limit": 2}),
        ("get_technical_analysis", {"symbol": "none"}),
        ("compare_stocks", {}),
        ("get_live_price", {"symbol": "none"}),
        ("get_price_history", {"symbol": "none"}),
        ("compare_stocks", {}),
        ("get_dividends", {}),
    ]
    calls = [
        {"call_id": i, "question_id": 1, "watchlist_id": i, "called_at": at(0)}
        | {"tool_name": tool, "tool_input": json.dumps(arguments)}
        for i, (tool, arguments) in enumerate(requests)
    ]
    new_tick = make_tick_json(symbol="PAIR", price=5.875, timestamp=at(5).isoformat())
    batch = {"batch_id": 1, "shard": 0, "received_at": at(9)}
    data_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    write_table(
        data_dir,
        "stream_batches",
        [batch | {"records": [delivery("{"), delivery(new_tick)]}],
    )
    write_table(data_dir, "ticks", make_tick_rows(PAIR=[5.0, 6.0]))
    write_table(
        data_dir, "watchlists", [{"watchlist_id": 3, "symbols": ["NONE", "PAIR"]}]
    )
    write_table(data_dir, "tool_calls", calls)

    null_fields = (None,) * 4
    no_data = ("NONE", None, None, None, "NO DATA", "NO DATA", None, None)
    for _ in range(2):
        result_df = consumer.batches_to_tool_results(
            spark, str(data_dir), str(output_dir)
        )
        assert list(map(tuple, result_df.orderBy("call_id", "pos").collect())) == [
            (0, 1, "ok", "PAIR", at(5), 5.875, 0.0494, *null_fields),
            (1, 1, "ok", "PAIR", at(1), 6.0, 0.0, *null_fields),
            (1, 2, "ok", "PAIR", at(5), 5.875, 0.0494, *null_fields),
            (2, 1, "ok", *no_data),
            # A gain of 1 and a loss of 1/8 score as overbought (-2); MACD is above its signal (+1).
            (3, 1, "ok", "PAIR", None, 5.875, None, "SELL", "HOLD", 20, 88.9),
            (3, 2, "ok", *no_data),
            *((call_id, 0, "ok", *null_fields, *null_fields) for call_id in (4, 5, 6)),
            (7, 0, "unknown_tool", *null_fields, *null_fields),
        ]
    parquet_dfs = (
        spark.read.parquet(str(output_dir / name))
        for name in ("serving", "tool_results")
    )
    assert [df.count() for df in parquet_dfs] == [3, 10]


def test_field_profile_counts_json_types_and_missing_fields(spark, odd_dir, delivered):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }
    type_names |= {list: "array", dict: "object"}
    required_fields = [
        "symbol",
        "timestamp",
        "price",
        "price_change",
        "pct_change",
        "volume",
    ]
    daily_counts, batch_ids = Counter(), {}
    for batch, _, record in delivered:
        if not record.problem:
            day = batch["received_at"].date()
            daily_counts[day] += 1
            types = {
                field: type_names[type(value)] for field, value in record.fields.items()
            }
            for field, json_type in (
                dict.fromkeys(required_fields, "absent") | types
            ).items():
                batch_ids.setdefault((day, field, json_type), []).append(
                    batch["batch_id"]
                )
    profile_df = audits.payload_field_profile(spark, odd_dir)
    expected = (
        (*key, len(ids), len(ids) / daily_counts[key[0]], min(ids))
        for key, ids in batch_ids.items()
    )
    assert_same_rows(
        profile_df, (dict(zip(profile_df.columns, row)) for row in expected)
    )


def test_quarantine_reasons_aggregates_by_day_and_reason(spark, odd_dir, tmp_path):
    outcomes_df = consumer.record_outcomes(spark, odd_dir, str(tmp_path)).drop(
        "outcome"
    )
    quarantine_df = (
        QUARANTINE_LAYOUT.at(spark, str(tmp_path))
        .read()
        .join(outcomes_df, ["batch_id", "pos"])
    )
    groups = {}
    for record in records(quarantine_df.orderBy("batch_id", "pos")):
        groups.setdefault((record["received_at"].date(), record["reason"]), []).append(
            record
        )
    expected = [
        {
            "received_day": day,
            "reason": reason,
            "record_count": len(group),
            "stored_nowhere": sum(
                not (record["archived"] or record["served"]) for record in group
            ),
            "first_batch_id": group[0]["batch_id"],
            "first_pos": group[0]["pos"],
        }
        for (day, reason), group in groups.items()
    ]
    assert_same_rows(audits.quarantine_reasons(spark, odd_dir), expected)
