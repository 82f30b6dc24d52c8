"""Batch execution of the advisor's four data tools over a table of calls.

Each result is computed once per symbol or watchlist and then joined to the calls. The joins are
salted to handle skew, since a large share of all calls may request the same symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.skew import salted_join
from tickwright.functions.scoring import AS_WRITTEN, ScoringProfile
from tickwright.functions.strict_json import JsonField, with_json_fields
from tickwright.operators.history import (
    HISTORY_LENGTH,
    get_latest_prices,
    collect_price_arrays,
    get_latest_ticks_by_depth,
)
from tickwright.operators.signals import (
    REPORT_COLUMNS,
    mark_missing_reports,
    with_report,
)
from tickwright.operators.watchlists import explode_entries, rank_by_timeframe
from tickwright.sources.scratch import materialize

LIVE_PRICE = "get_live_price"
ANALYSIS = "get_technical_analysis"
PRICE_HISTORY = "get_price_history"
COMPARE = "compare_stocks"

# The arguments that each tool takes.
TOOL_ARGUMENTS = {
    LIVE_PRICE: ("symbol",),
    ANALYSIS: ("symbol",),
    PRICE_HISTORY: ("symbol", "limit"),
    COMPARE: ("timeframe",),
}
DEFAULT_LIMIT = 20
MAX_LIMIT = 2**31 - 1
DEFAULT_TIMEFRAME = "both"
# Above this many ticks, the JSON response would approach Spark's 2 GB limit for a single value.
MAX_RESPONSE_TICKS = 10_000_000

_PAGE_TICKS = 20
_TEXT_PAGE_TICKS = 1000
_TICK_COLUMNS = ("symbol", "ts", "seq", "price", "price_change", "pct_change")
_SUMMARY_COLUMNS = ("symbol", "short_term", "long_term")


def with_named_symbol(calls: DataFrame) -> DataFrame:
    """Parse the tool arguments into `fields` and add the uppercased `symbol`, if present."""
    parsed = with_json_fields(calls, "tool_input", ("symbol", "limit", "timeframe"))
    return parsed.withColumn(
        "symbol", F.upper(JsonField.named("symbol").string())
    ).drop("is_json")


def validate(calls: DataFrame) -> DataFrame:
    """Add each call's `status` and, if that is 'ok', its symbol, row_limit and timeframe."""

    def accepts_argument(argument: str) -> Column:
        tools = [
            tool for tool, arguments in TOOL_ARGUMENTS.items() if argument in arguments
        ]
        return F.col("tool_name").isin(tools)

    limit = JsonField.named("limit")
    timeframe = JsonField.named("timeframe").string()
    row_limit = F.when(~limit.is_present, DEFAULT_LIMIT).when(
        limit.is_integer & limit.integer().between(1, MAX_LIMIT),
        limit.integer().try_cast("int"),
    )
    status = (
        F.when(~F.col("tool_name").isin(list(TOOL_ARGUMENTS)), "unknown_tool")
        .when(F.col("fields").isNull(), "bad_input")
        .when(accepts_argument("symbol") & F.col("symbol").isNull(), "bad_symbol")
        .when(accepts_argument("limit") & F.col("row_limit").isNull(), "bad_limit")
        .otherwise("ok")
    )
    valid_timeframe = F.when(timeframe.isin("short_term", "long_term"), timeframe)
    is_valid = F.col("status") == "ok"
    arguments = {
        "symbol": F.when(is_valid & accepts_argument("symbol"), F.col("symbol")),
        "row_limit": F.when(is_valid & accepts_argument("limit"), F.col("row_limit")),
        "timeframe": F.when(
            is_valid & accepts_argument("timeframe"),
            valid_timeframe.otherwise(DEFAULT_TIMEFRAME),
        ),
    }
    return (
        with_named_symbol(calls)
        .withColumn("row_limit", row_limit)
        .withColumn("status", status)
        .withColumns(arguments)
        .drop("fields", "tool_input")
    )


def filter_valid_calls(tool: str, validated_calls: DataFrame) -> DataFrame:
    """Return the valid calls to the given tool."""
    return validated_calls.filter(
        (F.col("tool_name") == tool) & (F.col("status") == "ok")
    )


def join_to_calls(calls: DataFrame, results: DataFrame, *join_keys: str) -> DataFrame:
    """Left join calls to their results on `join_keys`, salting by call ID."""
    return salted_join(calls, results, join_keys, spread_by=["call_id"], how="left")


def get_requested_ticks(
    validated_calls: DataFrame,
    writes: DataFrame,
    report_symbols: DataFrame | None = None,
) -> DataFrame:
    """Return as many of each symbol's latest ticks as its calls need, with `age` and `depth`.

    Symbols in `report_symbols` also get enough ticks for a report. Ticks for all other symbols are
    filtered out before the shuffle.
    """
    default_depth = F.when(F.col("tool_name") == ANALYSIS, HISTORY_LENGTH).otherwise(1)
    requested_depths = validated_calls.select(
        "symbol", F.coalesce("row_limit", default_depth).alias("depth")
    )
    if report_symbols is not None:
        requested_depths = requested_depths.union(
            report_symbols.select("symbol", F.lit(HISTORY_LENGTH))
        )
    depths = requested_depths.groupBy("symbol").agg(F.max("depth").alias("depth"))
    writes = writes.select(*(name for name in writes.columns if name in _TICK_COLUMNS))
    return materialize(get_latest_ticks_by_depth(writes, depths).drop("seq"))


def live_prices(validated_calls: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the latest stored tick for each live-price call's symbol."""
    joined = join_to_calls(
        filter_valid_calls(LIVE_PRICE, validated_calls),
        get_latest_prices(writes),
        "symbol",
    )
    error = F.when(F.col("ts").isNull(), "no_data")
    return joined.select(
        "call_id",
        "symbol",
        "ts",
        "price",
        "price_change",
        "pct_change",
        error.alias("error"),
    )


def price_histories(validated_calls: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the ticks for each price-history call, numbered by `pos` from the oldest.

    `ticks` is the output of `get_requested_ticks`. A call with no ticks gets one row with `pos` 0.
    """
    requests = filter_valid_calls(PRICE_HISTORY, validated_calls)
    ticks = ticks.fillna({"pct_change": 0.0})
    request_sizes = join_to_calls(
        requests, ticks.groupBy("symbol").count(), "symbol"
    ).select(
        "call_id",
        "symbol",
        F.least("row_limit", F.coalesce("count", F.lit(0))).cast("int").alias("points"),
    )
    # Include the page in the join key, so small requests don't match the extra ticks fetched for
    # large ones, and large requests are distributed across many tasks.
    last_page = F.floor(F.greatest(F.col("points") - 1, F.lit(0)) / _PAGE_TICKS)
    requested_pages = materialize(
        request_sizes.withColumn("page", F.explode(F.sequence(F.lit(0), last_page)))
    )
    paged_ticks = ticks.withColumn("page", F.floor(F.col("age") / _PAGE_TICKS))
    pos = F.coalesce(F.col("points") - F.col("age"), F.lit(0)).cast("int")
    return (
        join_to_calls(requested_pages, paged_ticks, "symbol", "page")
        .filter((F.col("points") == 0) | (F.col("age") < F.col("points")))
        .select(
            "call_id", pos.alias("pos"), "symbol", "points", "ts", "price", "pct_change"
        )
    )


def analyses(validated_calls: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the advice and the full JSON report for each analysis call's symbol."""
    return _with_reports(validated_calls, reports).select(
        *("call_id", "symbol", "short_term", "long_term", "confidence", "error"),
        _to_json(*REPORT_COLUMNS).alias("report_json"),
    )


def rankings(
    validated_calls: DataFrame,
    watchlists: DataFrame,
    reports: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Return `stocks` for each comparison call: the reports for its watchlist, best first."""
    ranked_report = F.struct("place", F.struct(*columns).alias("report"))
    ranked = (
        rank_by_timeframe(watchlists, reports)
        .groupBy("watchlist_id", "timeframe")
        .agg(F.sort_array(F.collect_list(ranked_report))["report"].alias("stocks"))
    )
    joined = join_to_calls(
        filter_valid_calls(COMPARE, validated_calls),
        ranked,
        "watchlist_id",
        "timeframe",
    )
    return joined.select(
        "call_id", "timeframe", F.coalesce("stocks", F.array()).alias("stocks")
    )


def build_comparisons(
    validated_calls: DataFrame, watchlists: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return `rankings` with only the symbols and their short-term and long-term labels."""
    ranked = rankings(validated_calls, watchlists, reports, _SUMMARY_COLUMNS)
    return ranked.select("call_id", "timeframe", *_ranking_summary())


@dataclass(frozen=True)
class Toolbox:
    """Runs all four tools from a single pass over the ticks, for jobs that use them together."""

    validated: DataFrame
    watchlists: DataFrame
    ticks: DataFrame
    reports: DataFrame

    @classmethod
    def prepare(
        cls,
        validated_calls: DataFrame,
        writes: DataFrame,
        watchlists: DataFrame,
        scoring: ScoringProfile = AS_WRITTEN,
        report_on_all: bool = False,
    ) -> Toolbox:
        """Materialize the watchlists, ticks and reports that `validated_calls` need.

        If `report_on_all` is set, build a report for every call's symbol.
        """
        watchlist_ids = (
            filter_valid_calls(COMPARE, validated_calls)
            .select("watchlist_id")
            .distinct()
        )
        watchlists = materialize(
            watchlists.join(watchlist_ids, "watchlist_id", "left_semi")
        )
        report_symbols = explode_entries(watchlists).select("symbol")
        if report_on_all:
            report_symbols = report_symbols.union(validated_calls.select("symbol"))
        ticks = get_requested_ticks(validated_calls, writes, report_symbols)
        recent_ticks = ticks.filter(
            (F.col("age") < HISTORY_LENGTH) & (F.col("depth") >= HISTORY_LENGTH)
        )
        reports = materialize(
            with_report(collect_price_arrays(recent_ticks), scoring).select(
                *REPORT_COLUMNS
            )
        )
        return cls(validated_calls, watchlists, ticks, reports)

    def live_prices(self) -> DataFrame:
        return live_prices(self.validated, self.ticks.filter(F.col("age") == 0))

    def price_histories(self) -> DataFrame:
        return price_histories(self.validated, self.ticks)

    def analyses(self) -> DataFrame:
        return analyses(self.validated, self.reports)

    def rankings(self, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
        return rankings(self.validated, self.watchlists, self.reports, columns)


def dispatch(calls: DataFrame, writes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Validate every call, route it to its tool and return the result or error as JSON.

    Identical requests are deduplicated and share the response built for the first call.
    Histories are never truncated: one that exceeds `MAX_RESPONSE_TICKS` returns a
    response_too_large error. Use `explode_results` to get the full history.
    """
    compare_watchlist_id = F.when(
        F.col("tool_name") == COMPARE, F.col("watchlist_id")
    ).alias("watchlist_id")
    request_columns = ("tool_name", "status", "symbol", "row_limit", "timeframe")
    request_key = _to_json(*request_columns, compare_watchlist_id)
    validated_calls = materialize(
        validate(calls.drop("question")).withColumn("request", request_key)
    )
    distinct_requests = materialize(
        validated_calls.groupBy("request", *request_columns).agg(
            F.min("call_id").alias("call_id"),
            F.min("watchlist_id").alias("watchlist_id"),
        )
    )
    responses = distinct_requests.select("call_id", "request").join(
        _responses(Toolbox.prepare(distinct_requests, writes, watchlists)), "call_id"
    )
    return join_to_calls(validated_calls, responses.drop("call_id"), "request").select(
        "call_id", "status", "symbol", "row_limit", "timeframe", "response"
    )


def explode_results(tools: Toolbox) -> DataFrame:
    """Return one row per tick or symbol in each call's result, or one row at `pos` 0 if empty."""
    tick_columns = ("ts", "price", "pct_change")
    advice_columns = ("short_term", "long_term", "confidence", "rsi")
    analysis_columns = (
        "call_id",
        "pos",
        "symbol",
        F.col("latest_price").alias("price"),
        *advice_columns,
    )
    quotes = tools.live_prices().withColumn("pos", F.col("error").isNull().cast("int"))
    comparisons = (
        tools.rankings(["symbol", "latest_price", *advice_columns])
        .select("call_id", F.posexplode_outer("stocks"))
        .select("call_id", (F.col("pos") + 1).alias("pos"), "col.*")
    )
    result_dfs = [
        tools.validated.filter(F.col("status") != "ok").select("call_id", "status"),
        quotes.select("call_id", "pos", "symbol", *tick_columns),
        tools.price_histories().drop("points"),
        _with_reports(tools.validated, tools.reports)
        .withColumn("pos", F.lit(1))
        .select(*analysis_columns),
        comparisons.select(*analysis_columns),
    ]
    results = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    symbol = F.when(F.col("pos") > 0, F.col("symbol")).alias("symbol")
    filled = results.fillna({"pos": 0, "status": "ok"})
    return filled.select(
        "call_id", "pos", "status", symbol, *tick_columns, *advice_columns
    )


def _with_reports(validated_calls: DataFrame, reports: DataFrame) -> DataFrame:
    return mark_missing_reports(
        join_to_calls(filter_valid_calls(ANALYSIS, validated_calls), reports, "symbol")
    )


def _responses(tools: Toolbox) -> DataFrame:
    response_dfs = [
        tools.validated.filter(F.col("status") != "ok").select(
            "call_id", _to_json(F.col("status").alias("error"), "tool_name")
        ),
        tools.live_prices().select(
            "call_id",
            _to_json("symbol", "ts", "price", "price_change", "pct_change", "error"),
        ),
        tools.analyses().select("call_id", "report_json"),
        _build_history_responses(tools.price_histories()),
        tools.rankings().select(
            "call_id", _to_json("timeframe", *_ranking_summary(), "stocks")
        ),
    ]
    return reduce(
        DataFrame.union, (df.toDF("call_id", "response") for df in response_dfs)
    )


def _build_history_responses(histories: DataFrame) -> DataFrame:
    """Serialize pages of ticks to JSON in parallel, then concatenate each call's in one task."""
    within_limit = F.col("points") <= MAX_RESPONSE_TICKS
    group_keys = ("call_id", "symbol", "points")

    def concat_sorted_text(sort_key: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(sort_key, "text")))["text"], ","
        )

    json_prefix = F.regexp_replace(
        _to_json("symbol", "points"), r"\}\z", ',"history":['
    )
    full_response = F.concat(json_prefix, "text", F.lit("]}"))
    error_response = _to_json(
        "symbol", "points", F.lit("response_too_large").alias("error")
    )
    return (
        histories.filter(within_limit | (F.col("pos") == 1))
        .withColumn(
            "text",
            F.when(F.col("pos") > 0, _to_json("pos", "ts", "price", "pct_change")),
        )
        .groupBy(*group_keys, F.floor(F.col("pos") / _TEXT_PAGE_TICKS).alias("page"))
        .agg(concat_sorted_text("pos").alias("text"))
        .groupBy(*group_keys)
        .agg(concat_sorted_text("page").alias("text"))
        .select(
            "call_id", F.when(within_limit, full_response).otherwise(error_response)
        )
    )


def _ranking_summary() -> list[Column]:
    return [F.col("stocks")[name].alias(f"{name}s") for name in _SUMMARY_COLUMNS]


def _to_json(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object, omitting nulls."""
    options = {
        "ignoreNullFields": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    }
    return F.to_json(F.struct(*columns), options)
