SELECT symbol, rsi_points, trend_points, long_points, macd_points, band_points,
    score, short_term, long_term, confidence,
    score - lag(score) OVER (PARTITION BY symbol ORDER BY corrected) AS score_shift
FROM $scored_tails
WHERE pos >= 2
QUALIFY corrected
