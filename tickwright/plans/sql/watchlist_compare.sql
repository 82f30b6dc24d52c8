SELECT watchlist_id, pos, symbol,
    row_number() OVER (
        PARTITION BY watchlist_id ORDER BY coalesce(confidence, 0) DESC, pos
    )::INT AS place,
    latest_price, coalesce(short_term, 'NO DATA') AS short_term,
    coalesce(long_term, 'NO DATA') AS long_term, rsi, confidence
FROM $watchlist_entries LEFT JOIN $symbol_reports USING (symbol)
