SELECT trade_day, board,
    row_number() OVER (
        PARTITION BY trade_day, board
        ORDER BY if(board = 'most_traded', volume, 0) DESC,
            if(board = 'most_traded', 0, abs(return_pct)) DESC, symbol
    )::INT AS place,
    symbol, name, close_price, return_pct, volume
FROM (SELECT *, unnest(['gainers', 'losers', 'most_traded']) AS board FROM $daily_bars)
LEFT JOIN instruments USING (symbol)
WHERE CASE board WHEN 'gainers' THEN return_pct > 0 WHEN 'losers' THEN return_pct < 0 ELSE true END
QUALIFY place <= 5
