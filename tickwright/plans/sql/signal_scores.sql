SELECT symbol, rsi_points, trend_points, long_points, macd_points, band_points,
    score, short_term, long_term, confidence
FROM $scored_tails
WHERE pos >= 2 AND NOT corrected
