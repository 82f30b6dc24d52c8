WITH series AS $whole_series
SELECT id AS symbol, ts, price, ma7, ma20, ma50 FROM $rolling_indicators
