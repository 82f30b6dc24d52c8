SELECT * FROM $symbol_reports
UNION ALL BY NAME
SELECT symbol, 0 AS data_points, 'NO DATA' AS short_term, 'NO DATA' AS long_term, 'no_data' AS error
FROM instruments ANTI JOIN ticks USING (symbol)
