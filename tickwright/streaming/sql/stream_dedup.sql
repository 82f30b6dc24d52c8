SELECT DISTINCT symbol, ts, price::DOUBLE AS price, price_change::DOUBLE AS price_change,
    pct_change::DOUBLE AS pct_change, volume
FROM ticks
