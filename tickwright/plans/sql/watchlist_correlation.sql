WITH moves AS (
    SELECT symbol, time_bucket(INTERVAL 10 SECONDS, ts) AS slot, sum(pct_change) AS move
    FROM $ticks_in_force WHERE pct_change IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_lists
    FROM $watchlist_members AS a JOIN $watchlist_members AS b USING (watchlist_id)
    WHERE a.symbol < b.symbol GROUP BY ALL
)
SELECT symbol_a, symbol_b, count(*) AS slots, round(corr(a.move, b.move), 6) AS correlation,
    shared_lists
FROM pairs
JOIN moves AS a ON a.symbol = symbol_a
JOIN moves AS b ON b.symbol = symbol_b AND b.slot = a.slot
GROUP BY symbol_a, symbol_b, shared_lists
HAVING slots >= 10 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
