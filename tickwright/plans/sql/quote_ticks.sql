-- The accepted quotes with their price and its change.
WITH priced AS (
    SELECT *, greatest(printf('%.2f', raw_price)::DECIMAL(30, 2), 1) AS amount
    FROM (SELECT DISTINCT * FROM feed_quotes WHERE isfinite(raw_price))
    JOIN instruments USING (symbol)
), paired AS (
    SELECT *, coalesce(lag(amount) OVER in_order, start_price) AS previous FROM priced
    WINDOW in_order AS (PARTITION BY session_id, symbol ORDER BY quoted_at, quote_id)
)
SELECT quote_id, session_id, symbol, name, volume, quoted_at AS ts,
    amount::DOUBLE AS price,
    (amount - previous)::DOUBLE AS price_change,
    round_even(
        ((amount - previous) * 100)::HUGEINT * 1000000 / nullif(previous * 100, 0)::HUGEINT, 0
    ) / 10000 AS pct_change,
    coalesce(send_status = 200, false) AS is_sent,
    coalesce(abs(pct_change) > 1, false) AS anomaly
FROM paired
