WITH alerted AS (
    SELECT symbol, ts, max(abs(pct_change))::DOUBLE AS size FROM ticks GROUP BY ALL HAVING size > 1
)
SELECT watchlist_id, ts::DATE AS trade_day, count(*) AS alerts,
    count(DISTINCT symbol) AS symbol_count,
    first(symbol ORDER BY size DESC, ts, symbol) AS top_symbol,
    first(ts ORDER BY size DESC, ts, symbol) AS top_ts, max(size) AS top_size
FROM $watchlist_members JOIN alerted USING (symbol)
GROUP BY ALL
