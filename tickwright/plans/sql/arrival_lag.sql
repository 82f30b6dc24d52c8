WITH arrivals AS (
    SELECT symbol, ts, min(arrived_at) AS arrival FROM ticks GROUP BY ALL
), lags AS (
    SELECT symbol, epoch_us(arrival) - epoch_us(ts) AS lag_us,
        min(arrival) OVER (PARTITION BY symbol ORDER BY ts DESC) < arrival AS overtaken
    FROM arrivals
)
SELECT symbol, count(*) AS tick_count,
    list(lag_us ORDER BY lag_us)[(count(*) + 1) // 2] AS lag_p50_us,
    list(lag_us ORDER BY lag_us)[(99 * count(*) + 99) // 100] AS lag_p99_us,
    max(lag_us) AS lag_max_us,
    count(*) FILTER (overtaken) AS out_of_order
FROM lags
GROUP BY symbol
