-- Moving averages, RSI and Bollinger bands of the enclosing query's series (id, ts, price).
WITH moves AS (
    SELECT id, ts, price, (price * 100)::HUGEINT AS cents,
        coalesce(cents - lag(cents) OVER (PARTITION BY id ORDER BY ts), 0) AS move
    FROM series
), sums AS (
    SELECT id, ts, price, move,
        row_number() OVER in_order AS pos,
        round_even(sum(cents) OVER last_7 / count(*) OVER last_7, 0) AS mean_7,
        round_even(sum(cents) OVER last_20 / count(*) OVER last_20, 0) AS mean_20,
        round_even(sum(cents) OVER last_50 / count(*) OVER last_50, 0) AS mean_50,
        sum(greatest(move, 0)) OVER last_14 AS gain,
        sum(greatest(-move, 0)) OVER last_14 AS loss,
        count(*) OVER last_20 AS n,
        sum(cents) OVER last_20 AS total,
        sum(cents * cents) OVER last_20 AS squares
    FROM moves
    WINDOW in_order AS (PARTITION BY id ORDER BY ts),
        last_7 AS (in_order ROWS 6 PRECEDING),
        last_14 AS (in_order ROWS 13 PRECEDING),
        last_20 AS (in_order ROWS 19 PRECEDING),
        last_50 AS (in_order ROWS 49 PRECEDING)
), deviations AS (
    SELECT *,
        if(n = 1, 0, round_even(sqrt((n * squares - total * total) / (n * (n - 1))), 0)) AS std
    FROM sums
)
SELECT id, ts, pos, price::DOUBLE AS price, move / 100 AS delta,
    mean_7 / 100 AS ma7, mean_20 / 100 AS ma20, mean_50 / 100 AS ma50,
    if(loss = 0, 50, round_even(10000 * gain / (gain + loss), 0) / 100) AS rsi,
    mean_20 / 100 AS bb_mid, std / 100 AS bb_std,
    (mean_20 + 2 * std) / 100 AS bb_upper, (mean_20 - 2 * std) / 100 AS bb_lower
FROM deviations
