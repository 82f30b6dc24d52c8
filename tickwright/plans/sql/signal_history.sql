WITH series AS $whole_series
SELECT id AS symbol, ts, price, score, short_term, long_term, confidence,
    lag(score) OVER (PARTITION BY id, ts ORDER BY corrected) AS score_as_written
FROM $scored_series
WHERE pos >= 2
QUALIFY corrected
