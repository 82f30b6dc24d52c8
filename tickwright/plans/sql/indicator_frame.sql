WITH series AS (SELECT symbol AS id, ts, price, pct_change, volume FROM $history_tail)
SELECT id AS symbol, ts, price, pct_change, volume, ma7, ma20, ma50, rsi,
    macd, macd_signal, macd_hist, bb_mid, bb_std, bb_upper, bb_lower
FROM series
JOIN $rolling_indicators USING (id, ts, price)
JOIN $exponential_indicators USING (id, ts, price)
