WITH labelled AS (
    SELECT watchlist_id, timeframe, entry.pos, symbol,
        CASE WHEN assessed.pos IS NULL THEN 'NO DATA' WHEN assessed.pos = 1 THEN 'INSUFFICIENT DATA'
            WHEN timeframe = 'short_term' THEN short_term ELSE long_term END AS label,
        if(assessed.pos = 1, 0, confidence) AS confidence
    FROM (SELECT *, unnest(['short_term', 'long_term']) AS timeframe FROM $watchlist_entries) entry
    LEFT JOIN (SELECT * FROM $scored_tails WHERE corrected) AS assessed USING (symbol)
)
SELECT *, row_number() OVER (
    PARTITION BY watchlist_id, timeframe
    ORDER BY
        CASE label WHEN 'STRONG BUY' THEN 0 WHEN 'BUY' THEN 1 WHEN 'SELL' THEN 3
            WHEN 'STRONG SELL' THEN 4 ELSE 2 END,
        coalesce(confidence, 0) DESC, pos
)::INT AS place
FROM labelled
