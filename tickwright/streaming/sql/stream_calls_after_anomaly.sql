SELECT DISTINCT call_id, seq, symbol, called_at, ts, price::DOUBLE AS price,
    pct_change::DOUBLE AS pct_change
FROM $parsed_calls JOIN ticks USING (symbol)
WHERE abs(pct_change) > 1 AND ts BETWEEN called_at - INTERVAL 60 SECONDS AND called_at
