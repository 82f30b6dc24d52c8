SELECT * FROM (
    SELECT watchlist_id, generate_subscripts(symbols, 1)::INT - 1 AS pos, unnest(symbols) AS symbol
    FROM watchlists
)
WHERE symbol IS NOT NULL
