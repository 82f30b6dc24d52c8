SELECT symbol, ts, volume,
    avg(volume) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS volume_ma20,
    volume / nullif(volume_ma20, 0) AS relative_volume,
    sum(direction * volume) OVER (PARTITION BY symbol ORDER BY ts)::BIGINT AS on_balance_volume
FROM (
    SELECT symbol, ts, coalesce(volume, 0) AS volume,
        coalesce(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY ts)), 0) AS direction
    FROM $ticks_in_force
)
