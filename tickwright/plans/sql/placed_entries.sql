-- Every compared entry once per timeframe, with its place in that timeframe.
SELECT * EXCLUDE (place),
    row_number() OVER (
        PARTITION BY watchlist_id, timeframe
        ORDER BY CASE label WHEN 'BUY' THEN 0 WHEN 'SELL' THEN 2 ELSE 1 END, entry.place
    )::INT AS place
FROM (
    SELECT *, unnest(['short_term', 'long_term', 'both']) AS timeframe,
        unnest([short_term, long_term, NULL]) AS label
    FROM $watchlist_compare
) AS entry
