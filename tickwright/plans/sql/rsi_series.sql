WITH series AS $whole_series
SELECT id AS symbol, ts, delta, rsi FROM $rolling_indicators
