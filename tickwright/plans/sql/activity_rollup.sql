SELECT grain, period_key, count(*) AS tick_count, count(DISTINCT symbol) AS symbol_count,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(price * volume), 0)::DOUBLE AS turnover,
    count(*) FILTER (abs(pct_change) > 1) AS anomalies
FROM (
    SELECT *, unnest(['hour', 'day', 'month', 'year', 'all']) AS grain,
        unnest([
            strftime(ts, '%Y-%m-%dT%H'), strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'),
            strftime(ts, '%Y'), 'all'
        ]) AS period_key
    FROM $ticks_in_force
)
GROUP BY grain, period_key
