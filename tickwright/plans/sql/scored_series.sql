-- Every tick of the enclosing query's series, assessed once as written and once as corrected.
SELECT *,
    CASE WHEN rsi < 30 THEN 2 WHEN rsi > 70 THEN -2 ELSE 0 END AS rsi_points,
    CASE WHEN price > ma7 AND ma7 > ma20 THEN 2
        WHEN price < ma7 AND ma7 < ma20 THEN -2 ELSE 0 END AS trend_points,
    CASE WHEN ma7 > ma50 THEN 1 WHEN ma7 < ma50 THEN -1 ELSE 0 END AS long_points,
    CASE WHEN macd > macd_signal AND previous_macd <= if(corrected, previous_signal, 0)
            THEN if(corrected, 2, 0)
        WHEN macd < macd_signal AND previous_macd >= if(corrected, previous_signal, 0) THEN -2
        WHEN macd > macd_signal THEN 1 ELSE -1 END AS macd_points,
    CASE WHEN price <= bb_lower THEN 1 WHEN price >= bb_upper THEN -1 ELSE 0 END AS band_points,
    rsi_points + trend_points + long_points + macd_points + band_points AS score,
    CASE WHEN score >= 3 THEN 'STRONG BUY' WHEN score >= 1 THEN 'BUY' WHEN score = 0 THEN 'HOLD'
        WHEN score >= -2 THEN 'SELL' WHEN corrected THEN 'STRONG SELL'
        ELSE 'STRING SELL' END AS short_term,
    CASE WHEN score >= 4 THEN 'BUY' WHEN score >= -1 THEN 'HOLD' ELSE 'SELL' END AS long_term,
    least(100, 20 * abs(score)) AS confidence
FROM (
    SELECT *, pos = max(pos) OVER (PARTITION BY id) AS is_last, unnest([false, true]) AS corrected
    FROM $rolling_indicators JOIN $exponential_indicators USING (id, ts, price)
)
