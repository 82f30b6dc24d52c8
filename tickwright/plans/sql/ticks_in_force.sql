-- Per symbol and time, the write with the highest seq.
SELECT * FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
