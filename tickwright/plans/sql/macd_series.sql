WITH series AS $whole_series
SELECT id AS symbol, ts, ema12, ema26, macd, macd_signal, macd_hist FROM $exponential_indicators
