WITH requests AS (
    SELECT call_id, watchlist_id, input ->> 'timeframe' AS asked,
        if(asked IN ('short_term', 'long_term'), asked, 'both') AS timeframe
    FROM $parsed_calls WHERE tool_name = 'compare_stocks'
)
SELECT call_id, timeframe,
    coalesce(list(symbol ORDER BY place) FILTER (place > 0), []) AS symbols,
    coalesce(list(short_term ORDER BY place) FILTER (place > 0), []) AS short_terms,
    coalesce(list(long_term ORDER BY place) FILTER (place > 0), []) AS long_terms
FROM requests LEFT JOIN $placed_entries USING (watchlist_id, timeframe)
GROUP BY call_id, timeframe
