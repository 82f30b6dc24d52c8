WITH starts AS (
    SELECT *, row_number() OVER in_order AS pos, count(*) OVER (PARTITION BY symbol) AS size,
        lag(short_term) OVER in_order AS previous_label
    FROM $signal_history
    WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY previous_label IS DISTINCT FROM short_term
)
SELECT symbol, ts AS started_at, short_term, previous_label,
    coalesce(lead(pos) OVER in_order, size + 1) - pos AS tick_count, price AS start_price,
    lead(ts) OVER in_order AS ended_at, lead(price) OVER in_order AS end_price
FROM starts
WINDOW in_order AS (PARTITION BY symbol ORDER BY ts)
