SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INT AS pos,
    price::DOUBLE AS price, pct_change::DOUBLE AS pct_change, volume
FROM (
    SELECT * FROM $ticks_in_force
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 100
)
