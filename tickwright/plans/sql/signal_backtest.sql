WITH moves AS (
    SELECT *, lead(price, horizon) OVER (PARTITION BY symbol, horizon ORDER BY ts) - price AS move
    FROM (SELECT *, unnest([1, 10, 60]) AS horizon FROM $signal_history)
)
SELECT profile, horizon, score, count(*) AS cases, count(*) FILTER (move > 0) AS rises,
    count(*) FILTER (move < 0) AS falls, avg(100 * move / price) AS mean_return_pct
FROM (
    SELECT horizon, price, move, unnest(['corrected', 'as_written']) AS profile,
        unnest([score, score_as_written]) AS score
    FROM moves WHERE price > 0 AND move IS NOT NULL
)
GROUP BY ALL
