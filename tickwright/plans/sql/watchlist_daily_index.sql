WITH bars AS $daily_bars, levels AS (
    SELECT symbol, market.trade_day, max(bars.trade_day) < market.trade_day AS is_carried,
        100 * arg_max(close_price, bars.trade_day) / arg_min(close_price, bars.trade_day) AS level
    FROM (SELECT DISTINCT trade_day FROM bars) AS market
    JOIN bars ON bars.trade_day <= market.trade_day
    GROUP BY symbol, market.trade_day
)
SELECT watchlist_id, trade_day, count(*)::INT AS members,
    count(*) FILTER (is_carried)::INT AS carried, avg(level) AS index_level
FROM $watchlist_members JOIN levels USING (symbol)
GROUP BY ALL
