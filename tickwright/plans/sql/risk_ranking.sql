WITH risks AS (
    SELECT symbol, count(pct_change) AS moves,
        round_even(stddev_samp(pct_change), 6) AS realised_pct,
        list(pct_change ORDER BY pct_change NULLS LAST)[(moves + 19) // 20]::DOUBLE AS tail_pct,
        max(100 * (peak - price) / peak) AS max_drawdown_pct
    FROM (
        SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY ts) AS peak
        FROM $ticks_in_force WHERE price > 0
    )
    GROUP BY symbol HAVING moves >= 2
)
SELECT symbol, moves, realised_pct, 100 * volatility AS configured_pct, tail_pct, max_drawdown_pct,
    row_number() OVER (ORDER BY realised_pct DESC, symbol) AS place
FROM risks LEFT JOIN instruments USING (symbol)
