WITH series AS $whole_series
SELECT id AS symbol, ts, if(macd > macd_signal, 'up', 'down') AS direction, price, macd, macd_signal
FROM $exponential_indicators
WHERE macd > macd_signal AND previous_macd <= previous_signal
    OR macd < macd_signal AND previous_macd >= previous_signal
