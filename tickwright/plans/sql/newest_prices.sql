SELECT symbol, ts, seq, price::DOUBLE AS price,
    coalesce(price_change, 0)::DOUBLE AS price_change, coalesce(pct_change, 0)::DOUBLE AS pct_change
FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
