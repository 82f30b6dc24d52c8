WITH cases AS (
    SELECT *, unnest(['rsi', 'ma', 'macd', 'bands']) AS missing
    FROM $scored_tails WHERE pos >= 2 AND NOT corrected
), rescored AS (
    SELECT symbol, missing, short_term AS full_label,
        CASE missing
            WHEN 'rsi' THEN score - rsi_points
            WHEN 'ma' THEN score - trend_points - long_points
            WHEN 'macd' THEN score - macd_points - 1
            ELSE score - band_points + (price <= price * 0.98)::INT
        END AS score
    FROM cases
)
SELECT symbol, missing, score,
    CASE WHEN score >= 3 THEN 'STRONG BUY' WHEN score >= 1 THEN 'BUY' WHEN score = 0 THEN 'HOLD'
        WHEN score >= -2 THEN 'SELL' ELSE 'STRING SELL' END AS short_term,
    CASE WHEN score >= 4 THEN 'BUY' WHEN score >= -1 THEN 'HOLD' ELSE 'SELL' END AS long_term,
    least(100, 20 * abs(score)) AS confidence,
    short_term <> full_label AS changed
FROM rescored
