WITH turns AS (
    SELECT * FROM $macd_crossovers
    QUALIFY direction <> lag(direction, 1, 'down') OVER (PARTITION BY symbol ORDER BY ts)
), trades AS (
    SELECT symbol, ts AS entry_ts, price AS entry_price,
        lead(ts) OVER in_order AS exit_ts, lead(price) OVER in_order AS exit_price
    FROM turns
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY direction = 'up'
)
SELECT trades.*, round(exit_price - entry_price, 2) AS profit, min(price)::DOUBLE AS lowest_price
FROM trades JOIN $ticks_in_force USING (symbol)
WHERE ts >= entry_ts AND (exit_ts IS NULL OR ts <= exit_ts)
GROUP BY ALL
