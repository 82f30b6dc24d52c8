WITH series AS $whole_series
SELECT id AS symbol, ts, price, ma7, ma20, ma50, rsi, macd, macd_signal, macd_hist,
    bb_mid, bb_std, bb_upper, bb_lower
FROM $rolling_indicators JOIN $exponential_indicators USING (id, ts, price)
