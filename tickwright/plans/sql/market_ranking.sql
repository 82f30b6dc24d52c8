WITH assessed AS (
    SELECT symbol, if(pos > 1, price, NULL) AS latest_price,
        CASE WHEN pos > 1 THEN short_term WHEN pos = 1 THEN 'INSUFFICIENT DATA'
            ELSE 'NO DATA' END AS short_term,
        CASE WHEN pos > 1 THEN long_term WHEN pos = 1 THEN 'INSUFFICIENT DATA'
            ELSE 'NO DATA' END AS long_term,
        if(pos = 1, 0, confidence) AS confidence
    FROM (SELECT * FROM $scored_tails WHERE corrected) FULL JOIN instruments USING (symbol)
)
SELECT *, row_number() OVER (
    ORDER BY
        CASE short_term WHEN 'STRONG BUY' THEN 0 WHEN 'BUY' THEN 1 WHEN 'SELL' THEN 3
            WHEN 'STRONG SELL' THEN 4 ELSE 2 END,
        confidence DESC NULLS LAST, symbol
) AS place
FROM assessed
