SELECT symbol, date_trunc('minute', ts) AS minute_start,
    arg_min(price, ts)::DOUBLE AS open_price, max(price)::DOUBLE AS high_price,
    min(price)::DOUBLE AS low_price, arg_max(price, ts)::DOUBLE AS close_price,
    count(*) AS tick_count, coalesce(sum(volume), 0)::BIGINT AS volume
FROM $ticks_in_force
WHERE price > 0
GROUP BY ALL
