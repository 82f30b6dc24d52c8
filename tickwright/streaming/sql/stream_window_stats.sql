SELECT time_bucket(INTERVAL 10 SECONDS, ts) AS slot_start, coalesce(source, 'simulator') AS source,
    count(*) AS writes, count(*) FILTER (abs(pct_change) > 1) AS anomalies,
    coalesce(sum(volume), 0)::BIGINT AS volume, max(abs(pct_change))::DOUBLE AS largest_move
FROM (SELECT DISTINCT * FROM ticks)
GROUP BY 1, 2
