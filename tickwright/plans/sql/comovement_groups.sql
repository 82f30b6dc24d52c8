WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM $watchlist_correlation WHERE correlation >= 0.5
), reached AS (
    SELECT symbol, symbol AS other FROM linked
    UNION
    SELECT reached.symbol, linked.other FROM reached JOIN linked ON linked.symbol = reached.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size, links
FROM reached JOIN (SELECT symbol, count(*) AS links FROM linked GROUP BY symbol) USING (symbol)
GROUP BY symbol, links
