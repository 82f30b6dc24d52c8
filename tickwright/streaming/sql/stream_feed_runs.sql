WITH pauses AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) AS pause
    FROM (SELECT DISTINCT symbol, ts FROM ticks)
), runs AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY symbol ORDER BY ts) AS run
    FROM pauses
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count,
    first(pause ORDER BY ts) AS silence_before_us
FROM runs
GROUP BY symbol, run
