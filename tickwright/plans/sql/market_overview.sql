SELECT *, sum(advancers - decliners) OVER (ORDER BY trade_day)::BIGINT AS advance_decline
FROM (
    SELECT trade_day, count(*) AS symbol_count,
        count(*) FILTER (return_pct > 0) AS advancers,
        count(*) FILTER (return_pct < 0) AS decliners,
        count(*) FILTER (return_pct = 0) AS unchanged,
        median(return_pct) AS median_return_pct,
        sum(volume)::BIGINT AS volume, sum(anomalies)::BIGINT AS anomalies
    FROM $daily_bars GROUP BY trade_day
)
