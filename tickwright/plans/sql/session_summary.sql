SELECT session_id,
    round_even((epoch_us(stopped_at) - epoch_us(started_at)) / 6000000, 0) / 10 AS duration_minutes,
    count(*) FILTER (is_sent) AS sent,
    count(*) FILTER (NOT is_sent) AS errors,
    count(*) FILTER (is_sent AND anomaly) AS anomalies
FROM feed_sessions LEFT JOIN $quote_ticks USING (session_id)
GROUP BY ALL
