WITH bars AS $daily_bars, days AS (
    SELECT trade_day, lead(trade_day) OVER (ORDER BY trade_day) AS next_day
    FROM (SELECT DISTINCT trade_day FROM bars)
    QUALIFY next_day IS NOT NULL
), series AS (
    SELECT trade_day || symbol AS id, ts, price FROM days JOIN $ticks_in_force ON ts::DATE <= trade_day
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC) <= 100
), factors AS (
    SELECT symbol, days.trade_day,
        arg_max(close_price, bars.trade_day)
            / arg_max(close_price, bars.trade_day) FILTER (bars.trade_day <= days.trade_day) AS factor
    FROM days JOIN bars ON bars.trade_day <= next_day
    GROUP BY ALL
), labelled AS (
    SELECT watchlist_id, timeframe, trade_day, entry.pos, symbol, coalesce(factor, 1) AS factor,
        CASE WHEN assessed.pos IS NULL THEN 'NO DATA' WHEN assessed.pos = 1 THEN 'INSUFFICIENT DATA'
            WHEN timeframe = 'short_term' THEN short_term ELSE long_term END AS label,
        if(assessed.pos > 1, confidence, 0) AS confidence
    FROM (
        SELECT *, unnest(['short_term', 'long_term']) AS timeframe
        FROM (SELECT watchlist_id, symbol, min(pos) AS pos FROM $watchlist_entries GROUP BY ALL), days
    ) AS entry
    LEFT JOIN factors USING (symbol, trade_day)
    LEFT JOIN (SELECT * FROM $scored_series WHERE is_last AND corrected) AS assessed
        ON assessed.id = trade_day || symbol
), picks AS (
    SELECT *, if(label IN ('BUY', 'STRONG BUY'), factor, 1) AS growth,
        avg(factor) OVER (PARTITION BY watchlist_id, timeframe, trade_day) AS mean_factor
    FROM labelled
    QUALIFY row_number() OVER (
        PARTITION BY watchlist_id, timeframe, trade_day
        ORDER BY
            CASE label WHEN 'STRONG BUY' THEN 0 WHEN 'BUY' THEN 1 WHEN 'SELL' THEN 3
                WHEN 'STRONG SELL' THEN 4 ELSE 2 END,
            confidence DESC, pos
    ) = 1
)
SELECT watchlist_id, timeframe, trade_day, symbol, label, growth,
    100 * product(growth) OVER so_far AS equity,
    100 * product(mean_factor) OVER so_far AS list_equity
FROM picks
WINDOW so_far AS (PARTITION BY watchlist_id, timeframe ORDER BY trade_day)
