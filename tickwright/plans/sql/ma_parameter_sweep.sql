WITH cases AS (
    SELECT symbol, ts, price, unnest([7, 7, 7, 20, 20, 50]) AS fast_ticks,
        unnest([20, 50, 100, 50, 100, 100]) AS slow_ticks
    FROM $ticks_in_force
), positions AS (
    SELECT *, sum(price) OVER fast * count(*) OVER slow > sum(price) OVER slow * count(*) OVER fast
        AS is_long
    FROM cases
    WINDOW in_order AS (PARTITION BY symbol, fast_ticks, slow_ticks ORDER BY ts),
        fast AS (in_order ROWS fast_ticks - 1 PRECEDING),
        slow AS (in_order ROWS slow_ticks - 1 PRECEDING)
), steps AS (
    SELECT *, lag(is_long, 1, false) OVER in_order AS was_long,
        lead(price) OVER in_order - price AS move
    FROM positions
    WINDOW in_order AS (PARTITION BY symbol, fast_ticks, slow_ticks ORDER BY ts)
)
SELECT symbol, fast_ticks, slow_ticks, count(*) FILTER (is_long) AS long_ticks,
    count(*) FILTER (is_long AND NOT was_long) AS entries,
    coalesce(sum(move) FILTER (is_long), 0)::DOUBLE AS profit,
    row_number() OVER (PARTITION BY symbol ORDER BY profit DESC, fast_ticks, slow_ticks) = 1 AS best
FROM steps
GROUP BY symbol, fast_ticks, slow_ticks
