WITH requests AS (
    SELECT call_id, symbol,
        CASE WHEN NOT json_exists(input, 'limit') THEN 20
            WHEN json_type(input -> 'limit') = 'UBIGINT' THEN try_cast(input ->> 'limit' AS INT)
        END AS row_limit
    FROM $parsed_calls
    WHERE tool_name = 'get_price_history' AND symbol IS NOT NULL
), histories AS (
    SELECT * FROM requests LEFT JOIN $ticks_in_force USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ts DESC) <= row_limit
)
SELECT call_id, count(ts) OVER (PARTITION BY call_id ORDER BY ts)::INT AS pos, symbol,
    count(ts) OVER (PARTITION BY call_id)::INT AS points, ts, price::DOUBLE AS price,
    if(ts IS NULL, NULL, coalesce(pct_change, 0))::DOUBLE AS pct_change
FROM histories
