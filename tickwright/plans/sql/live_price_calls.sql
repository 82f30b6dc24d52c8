SELECT call_id, symbol, ts, price, price_change, pct_change,
    if(ts IS NULL, 'no_data', NULL) AS error
FROM $parsed_calls LEFT JOIN $newest_prices USING (symbol)
WHERE tool_name = 'get_live_price' AND symbol IS NOT NULL
