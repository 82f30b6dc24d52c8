SELECT watchlist_id, symbol, short_term, confidence, latest_price, reasons
FROM $watchlist_entries JOIN $symbol_reports USING (symbol)
QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY confidence DESC, pos) = 1
