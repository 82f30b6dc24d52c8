"""Generate plain-language answers to users' questions from the results of their tool calls.

Answers are rendered from templates, so they are reproducible and contain only numbers returned by
a tool. Each question is aggregated to a fixed set of facts, regardless of how many calls it made.
Recommendations use the corrected scoring profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.skew import salted_join
from tickwright.functions.scoring import CORRECTED, translate
from tickwright.operators.calls import COMPARE, Toolbox, validate
from tickwright.operators.signals import MIN_TICKS, mark_missing_reports
from tickwright.operators.watchlists import TERMS, rank_by_timeframe
from tickwright.sources.scratch import materialize

DISCLAIMER = (
    "These figures describe past prices and know nothing of your circumstances, "
    "so they are no investment advice. You can lose money by acting on them."
)

_RECOMMENDATIONS = {
    label: label.removeprefix("STRONG ") for label in CORRECTED.label_ranks
}
_REASONS = {
    "RSI_OVERSOLD": "recent selling looks overdone",
    "RSI_OVERBOUGHT": "recent buying looks overdone",
    "RSI_NEUTRAL": "neither buying nor selling looks overdone",
    "TREND_SHORT_UP": "the price is climbing above its recent averages",
    "TREND_SHORT_DOWN": "the price is sliding below its recent averages",
    "TREND_LONG_UP": "the longer trend points up",
    "TREND_LONG_DOWN": "the longer trend points down",
    "MACD_CROSS_UP": "momentum is turning up",
    "MACD_CROSS_DOWN": "momentum is turning down",
    "MACD_ABOVE": "momentum is strengthening",
    "MACD_BELOW": "momentum is not strengthening",
    "BAND_LOW": "the price is at the bottom of its usual range",
    "BAND_HIGH": "the price is at the top of its usual range",
}

# Matches a word, allowing the internal dots, slashes and hyphens that symbols can contain.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:[./-][\p{L}\p{N}]++)*+"
_LONG_TERM_PATTERN = r"(?i)\b(long[ -]?(term|run)|months?|years?)\b"
# Short symbols are easily confused with ordinary words, so a word needs a minimum length to match
# a symbol: (minimum if uppercase, minimum otherwise).
_MIN_LENGTHS_IF_LOOKED_UP = (1, 3)
_DEFAULT_MIN_LENGTHS = (2, 5)


def answer_questions(
    calls: DataFrame, writes: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return one answer per question, for the `symbol` and `timeframe` it asks about.

    The symbol is taken from the question text, then from its tool calls, then from the top of the
    compared watchlist. If no call looked up the mentioned symbol, the answer says so and makes no
    recommendation.
    """
    validated = materialize(validate(calls))
    tools = Toolbox.prepare(
        validated, writes, watchlists, CORRECTED, report_on_all=True
    )
    questions = _join_to_questions(
        _extract_questions(validated),
        _build_rankings(tools),
        "watchlist_id",
        "timeframe",
    )
    questions = materialize(questions)
    symbols = writes.select("symbol").union(validated.select("symbol")).distinct()
    facts = questions.join(
        _resolve_symbols(questions, validated, symbols), "question_id", "left"
    )
    facts = _join_to_questions(facts, _get_symbol_details(tools), "symbol", "looked_up")
    # Only the first and last ticks of the requested history are needed.
    max_age = F.when(F.col("row_limit") > 1, F.least("row_limit", "tick_count") - 1)
    start_prices = tools.ticks.filter("age > 0").select(
        "symbol", "age", F.col("price").alias("first")
    )
    facts = mark_missing_reports(
        _join_to_questions(
            facts.withColumn("age", max_age), start_prices, "symbol", "age"
        )
    )
    is_long_term = F.col("timeframe") == "long_term"
    label = F.when(is_long_term, F.col("long_term")).otherwise(F.col("short_term"))
    return facts.withColumn(
        "recommendation", translate(label, _RECOMMENDATIONS)
    ).select(
        *("question_id", "question", "symbol", "timeframe", "short_term", "long_term"),
        *(
            "recommendation",
            "confidence",
            "calls",
            "failed_calls",
            _format_answer().alias("answer"),
        ),
    )


def _join_to_questions(
    questions: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    return salted_join(
        materialize(questions), lookup, keys, spread_by=["question_id"], how=how
    )


def _extract_questions(validated: DataFrame) -> DataFrame:
    """Return each question with its watchlist and timeframe (from its calls, else its text)."""

    def first_non_null(value: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), F.col("call_id")))

    is_valid_compare = (F.col("tool_name") == COMPARE) & (F.col("status") == "ok")
    call_timeframe = F.min(F.when(F.col("timeframe").isin(*TERMS), F.col("timeframe")))
    text_timeframe = F.when(
        first_non_null(F.col("question")).rlike(_LONG_TERM_PATTERN), "long_term"
    )
    return validated.groupBy("question_id").agg(
        first_non_null(F.col("question")).alias("question"),
        first_non_null(F.when(is_valid_compare, F.col("watchlist_id"))).alias(
            "watchlist_id"
        ),
        F.coalesce(call_timeframe, text_timeframe, F.lit("short_term")).alias(
            "timeframe"
        ),
        F.count("*").alias("calls"),
        F.count_if(F.col("status") != "ok").alias("failed_calls"),
    )


def _build_rankings(tools: Toolbox) -> DataFrame:
    """Collect each watchlist's symbols per timeframe and rank those with enough data."""
    ranked_symbol = F.when(
        F.col("data_points") >= MIN_TICKS, F.struct("place", "symbol")
    )
    return (
        rank_by_timeframe(tools.watchlists, tools.reports, TERMS, CORRECTED)
        .groupBy("watchlist_id", "timeframe")
        .agg(
            F.collect_set("symbol").alias("listed"),
            F.array_distinct(
                F.sort_array(F.collect_list(ranked_symbol))["symbol"]
            ).alias("ranking"),
            F.bool_or(F.col("label").endswith("BUY")).alias("has_buy"),
        )
    )


def _resolve_symbols(
    questions: DataFrame, validated: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Resolve each question's `symbol`, with its `looked_up` flag and requested `row_limit`."""

    def extract_mentions(min_upper_length: int, min_other_length: int) -> Column:
        def is_long_enough(word: Column) -> Column:
            min_length = F.when(word == F.upper(word), min_upper_length).otherwise(
                min_other_length
            )
            return F.length(word) >= min_length

        words = F.filter(
            F.regexp_extract_all("question", F.lit(_WORD_PATTERN), 0), is_long_enough
        )
        return F.array_distinct(F.transform(words, lambda word: F.upper(word)))

    def explode_candidates(
        candidates: Column, priority: int, looked_up: bool
    ) -> DataFrame:
        rows = questions.select(
            "question_id", F.posexplode(candidates).alias("order", "symbol")
        )
        return rows.withColumns(
            {"claim": F.lit(priority), "looked_up": F.lit(looked_up)}
        )

    mentions = extract_mentions(*_MIN_LENGTHS_IF_LOOKED_UP)
    call_candidates = (
        validated.filter(F.col("symbol").isNotNull())
        .groupBy("question_id", "symbol")
        .agg(F.min("call_id").alias("order"), F.max("row_limit").alias("row_limit"))
        .join(questions.select("question_id", mentions.alias("named")), "question_id")
        .withColumn(
            "claim", F.when(F.array_contains("named", F.trim("symbol")), 1).otherwise(4)
        )
        .withColumn("looked_up", F.lit(True))
        .drop("named")
    )
    text_candidates = explode_candidates(
        extract_mentions(*_DEFAULT_MIN_LENGTHS), priority=3, looked_up=False
    )
    other_candidates = (
        explode_candidates(
            F.array_intersect(mentions, "listed"), priority=2, looked_up=True
        )
        .unionByName(
            _join_to_questions(text_candidates, symbols, "symbol", how="inner")
        )
        .unionByName(
            explode_candidates(F.slice("ranking", 1, 1), priority=5, looked_up=True)
        )
    )
    best_match = F.min_by(
        F.struct("symbol", "looked_up", "row_limit"), F.struct("claim", "order")
    )
    return (
        call_candidates.unionByName(other_candidates, allowMissingColumns=True)
        .groupBy("question_id")
        .agg(best_match.alias("subject"))
        .select("question_id", "subject.*")
    )


def _get_symbol_details(tools: Toolbox) -> DataFrame:
    """Return the report and latest tick for each symbol that was looked up."""
    latest_ticks = tools.ticks.groupBy("symbol").agg(
        F.count("*").alias("tick_count"),
        F.min_by("price", "age").alias("last"),
        F.min_by("pct_change", "age").alias("move"),
    )
    return tools.reports.join(latest_ticks, "symbol").withColumn(
        "looked_up", F.lit(True)
    )


def _format_answer() -> Column:
    timeframe_text = F.replace("timeframe", F.lit("_"), F.lit(" "))
    move_text = F.when(
        F.col("move").isNotNull(), F.format_string(", a move of %+.2f%%", "move")
    )
    quote_text = F.format_string(
        "%s last traded at %.2f%s.", "symbol", "last", move_text.otherwise("")
    )
    trend_text = F.format_string(
        "Over its last %d ticks, it went from %.2f to %.2f.",
        F.col("age") + 1,
        "first",
        "last",
    )
    rank = F.array_position("ranking", F.col("symbol"))
    top_symbol = F.get("ranking", 0)
    ranking_text = F.format_string(
        "On your watchlist, %s ranks first of %d for the %s%s%s.",
        *(top_symbol, F.size("ranking"), timeframe_text),
        F.when(
            rank > 1, F.format_string(" and %s is number %d", "symbol", rank)
        ).otherwise(""),
        F.when(F.col("has_buy"), "").otherwise(", but none of them is a buy"),
    )
    outlook_text = F.format_string(
        "For the short term (1-7 days), %s looks like a %s. "
        "For the long term (1-6 months), it looks like a %s. "
        "Its RSI is %.1f and its MACD %.4f; its last 7, 20 and 50 prices average "
        "%.2f, %.2f and %.2f. The signs: %s. Recommendation for the %s: %s, with %d%% confidence.",
        *("symbol", F.lower("short_term"), F.lower("long_term")),
        *("rsi", "macd", "ma7", "ma20", "ma50"),
        F.array_join(
            F.transform("reasons", lambda code: translate(code, _REASONS)), "; "
        ),
        *(timeframe_text, "recommendation", "confidence"),
    )
    fallback_text = F.format_string(
        "%s, so there is no short term or long term view, and no recommendation can be given "
        "with any confidence.",
        F.when(
            F.col("symbol").isNull(),
            "No market data could be looked up for this question",
        )
        .when(~F.col("looked_up"), F.format_string("%s was not looked up", "symbol"))
        .when(
            F.col("data_points") == 0,
            F.format_string("There are no prices for '%s'", "symbol"),
        )
        .otherwise(F.format_string("There are too few prices for %s", "symbol")),
    )
    failure_text = F.format_string(
        "%d of %d data requests failed.", "failed_calls", "calls"
    )
    sentences = F.concat_ws(
        " ",
        F.when(F.col("last").isNotNull(), quote_text),
        F.when(F.col("first").isNotNull(), trend_text),
        F.when(F.col("data_points") >= MIN_TICKS, outlook_text).otherwise(
            fallback_text
        ),
        F.when(top_symbol.isNotNull(), ranking_text),
        F.when(F.col("failed_calls") > 0, failure_text),
    )
    return F.concat_ws("\n", sentences, F.lit(DISCLAIMER))
