SELECT DISTINCT session_id, elapsed_s,
    count(*) FILTER (is_sent) OVER so_far AS sent,
    count(*) FILTER (NOT is_sent) OVER so_far AS errors,
    count(*) FILTER (is_sent AND anomaly) OVER so_far AS anomalies,
    greatest(1800 - elapsed_s, 0) AS remaining_s
FROM (
    SELECT *, greatest(epoch_us(ts) - epoch_us(started_at), 0) // 10000000 * 10 + 10 AS elapsed_s
    FROM $quote_ticks JOIN feed_sessions USING (session_id)
)
WINDOW so_far AS (PARTITION BY session_id ORDER BY elapsed_s)
