WITH closes AS (
    SELECT symbol AS id, ts::DATE AS day, arg_max(price, ts) AS price
    FROM $ticks_in_force GROUP BY ALL
), series AS (
    SELECT id, day AS ts, price FROM closes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC) <= 100
)
SELECT id AS symbol, pos::INT AS day_count, ts AS last_day, price AS close_price,
    rsi, macd, ma7, ma20, ma50, score, short_term, long_term, confidence
FROM $scored_series
WHERE is_last AND pos >= 2 AND corrected
