SELECT call_id, asked.symbol, seen.ts, seen.price::DOUBLE AS price,
    epoch_us(called_at) - epoch_us(seen.ts) AS age_us, settled.price::DOUBLE AS final_price
FROM $parsed_calls AS asked
LEFT JOIN ticks AS seen ON seen.symbol = asked.symbol AND seen.arrived_at <= called_at
LEFT JOIN $ticks_in_force AS settled ON settled.symbol = seen.symbol AND settled.ts = seen.ts
WHERE tool_name = 'get_live_price' AND asked.symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY seen.ts DESC, seen.seq DESC) = 1
