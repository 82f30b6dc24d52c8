WITH bars AS (
    SELECT symbol, ts::DATE AS trade_day,
        arg_min(price, ts)::DOUBLE AS open_price, max(price)::DOUBLE AS high_price,
        min(price)::DOUBLE AS low_price, arg_max(price, ts)::DOUBLE AS close_price,
        count(*) AS tick_count, coalesce(sum(volume), 0)::BIGINT AS volume,
        sum(price * volume) / nullif(sum(volume), 0) AS vwap,
        count(*) FILTER (abs(pct_change) > 1) AS anomalies,
        (arg_max(price, ts) * 100)::HUGEINT AS cents
    FROM $ticks_in_force WHERE price > 0 GROUP BY ALL
)
SELECT * EXCLUDE (cents),
    round_even((cents - lag(cents) OVER by_day) * 1000000 / lag(cents) OVER by_day, 0) / 10000
        AS return_pct
FROM bars
WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_day)
