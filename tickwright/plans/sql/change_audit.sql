SELECT symbol, ts, previous::DOUBLE AS previous_price, price::DOUBLE AS price,
    price_change::DOUBLE AS reported_change, change::DOUBLE AS actual_change,
    round_even(
        (change * 100)::HUGEINT * 1000000 / nullif(previous * 100, 0)::HUGEINT, 0
    ) / 10000 AS actual_pct,
    gap_us
FROM (
    SELECT *, lag(price) OVER in_order AS previous, price - previous AS change,
        epoch_us(ts) - epoch_us(lag(ts) OVER in_order) AS gap_us
    FROM $ticks_in_force
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
)
WHERE previous IS NOT NULL AND price_change IS DISTINCT FROM change
