WITH asked AS (
    SELECT call_id AS id, symbol, called_at FROM $parsed_calls
    WHERE tool_name = 'get_technical_analysis' AND symbol IS NOT NULL
), series AS (
    SELECT id, ts, price FROM asked JOIN $ticks_in_force USING (symbol) WHERE ts <= called_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC) <= 100
), later AS (
    SELECT id, arg_max(price, ts)::DOUBLE AS price_later
    FROM asked JOIN $ticks_in_force USING (symbol)
    WHERE ts > called_at AND ts <= called_at + INTERVAL 168 HOURS
    GROUP BY id
)
SELECT id AS call_id, symbol, coalesce(pos, 0)::INT AS data_points,
    CASE data_points WHEN 0 THEN 'NO DATA' WHEN 1 THEN 'INSUFFICIENT DATA'
        ELSE short_term END AS short_term,
    if(pos = 1, 0, confidence) AS confidence,
    price AS price_then, price_later,
    if(price > 0, 100 * (price_later - price) / price, NULL) AS return_pct
FROM asked
LEFT JOIN (SELECT * FROM $scored_series WHERE is_last AND NOT corrected) USING (id)
LEFT JOIN later USING (id)
