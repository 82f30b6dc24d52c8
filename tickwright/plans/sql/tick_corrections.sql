WITH versions AS (
    SELECT * FROM (SELECT DISTINCT * FROM ticks)
    WINDOW by_seq AS (PARTITION BY symbol, ts ORDER BY seq)
    QUALIFY price IS DISTINCT FROM lag(price) OVER by_seq
        OR volume IS DISTINCT FROM lag(volume) OVER by_seq
)
SELECT symbol, ts, row_number() OVER by_seq::INT AS version_no, seq, price::DOUBLE AS price, volume,
    arrived_at AS valid_from, lead(arrived_at) OVER by_seq AS valid_to
FROM versions
WINDOW by_seq AS (PARTITION BY symbol, ts ORDER BY seq)
QUALIFY count(*) OVER (PARTITION BY symbol, ts) >= 2
