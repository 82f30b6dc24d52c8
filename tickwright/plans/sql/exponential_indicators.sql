-- MACD of the enclosing query's series (id, ts, price), one tick after the other.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT id, ts, price::DOUBLE AS price, row_number() OVER (PARTITION BY id ORDER BY ts) AS pos
    FROM series
), walk AS (
    SELECT id, ts, price, pos, price AS ema12, price AS ema26, 0::DOUBLE AS level
    FROM numbered WHERE pos = 1
    UNION ALL
    SELECT id, ts, price, pos, fast, slow, 0.8 * level + 0.2 * round(fast - slow, 4)
    FROM (
        SELECT tick.*, walk.level,
            (11 * walk.ema12 + 2 * tick.price) / 13 AS fast,
            (25 * walk.ema26 + 2 * tick.price) / 27 AS slow
        FROM walk JOIN numbered AS tick ON tick.id = walk.id AND tick.pos = walk.pos + 1
    )
)
SELECT id, ts, price, ema12, ema26,
    round(ema12 - ema26, 4) + 0 AS macd,
    round(level, 4) + 0 AS macd_signal,
    round(macd - macd_signal, 4) AS macd_hist,
    lag(macd) OVER in_order AS previous_macd,
    lag(macd_signal) OVER in_order AS previous_signal
FROM walk
WINDOW in_order AS (PARTITION BY id ORDER BY ts)
