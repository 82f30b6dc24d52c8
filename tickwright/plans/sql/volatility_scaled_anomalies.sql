SELECT symbol, ts, price::DOUBLE AS price, pct_change::DOUBLE AS pct_change,
    start_price IS NOT NULL AS listed, instruments.name, volatility,
    if(isfinite(volatility) AND volatility > 0, pct_change / (100 * volatility), NULL) AS sigmas
FROM $ticks_in_force LEFT JOIN instruments USING (symbol)
WHERE abs(pct_change) > 1
