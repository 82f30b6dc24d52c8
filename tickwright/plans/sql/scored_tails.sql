-- Each symbol's last tick, assessed on its newest 100.
WITH series AS (
    SELECT symbol AS id, ts, price FROM $ticks_in_force
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 100
)
SELECT id AS symbol, * FROM $scored_series WHERE is_last
