WITH series AS $whole_series
SELECT id AS symbol, ts, price, bb_mid, bb_std, bb_upper, bb_lower FROM $rolling_indicators
