-- The report of every symbol that has ticks.
WITH assessed AS (SELECT * FROM $scored_tails WHERE NOT corrected)
SELECT symbol, pos::INT AS data_points, price AS latest_price, short_term, long_term, confidence,
    round_even(round(rsi * 100) / 10, 0) / 10 AS rsi, macd, ma7, ma20, ma50,
    list_filter([
        CASE rsi_points WHEN 2 THEN 'RSI_OVERSOLD' WHEN -2 THEN 'RSI_OVERBOUGHT'
            ELSE 'RSI_NEUTRAL' END,
        CASE trend_points WHEN 2 THEN 'TREND_SHORT_UP' WHEN -2 THEN 'TREND_SHORT_DOWN' END,
        CASE long_points WHEN 1 THEN 'TREND_LONG_UP' WHEN -1 THEN 'TREND_LONG_DOWN' END,
        CASE macd_points WHEN 0 THEN 'MACD_CROSS_UP' WHEN -2 THEN 'MACD_CROSS_DOWN'
            WHEN 1 THEN 'MACD_ABOVE' ELSE 'MACD_BELOW' END,
        CASE band_points WHEN 1 THEN 'BAND_LOW' WHEN -1 THEN 'BAND_HIGH' END
    ], lambda code: code IS NOT NULL) AS reasons
FROM assessed WHERE pos >= 2
UNION ALL BY NAME
SELECT symbol, 1 AS data_points, 'INSUFFICIENT DATA' AS short_term,
    'INSUFFICIENT DATA' AS long_term, 0 AS confidence, ['INSUFFICIENT_DATA'] AS reasons
FROM assessed WHERE pos = 1
