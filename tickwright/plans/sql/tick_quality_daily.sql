SELECT ts::DATE AS trade_day, coalesce(source, 'simulator') AS source,
    count(*) AS stored_rows,
    count(DISTINCT seq) AS writes,
    count(DISTINCT seq) FILTER (seq < last_seq) AS overwritten,
    count(DISTINCT seq) FILTER (
        price_change IS NULL OR pct_change IS NULL OR volume IS NULL
    ) AS missing_values,
    count(DISTINCT seq) FILTER (price < 1) AS below_floor,
    count(DISTINCT seq) FILTER (
        tick_date IS DISTINCT FROM strftime(ts, '%Y-%m-%d')
        OR tick_hour IS DISTINCT FROM strftime(ts, '%H')
    ) AS wrong_clock,
    count(DISTINCT seq) FILTER (start_price IS NULL) AS unlisted
FROM (SELECT *, max(seq) OVER (PARTITION BY symbol, ts) AS last_seq FROM ticks)
LEFT JOIN instruments USING (symbol)
GROUP BY 1, 2
