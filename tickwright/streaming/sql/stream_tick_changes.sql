SELECT quote_id, session_id, symbol, ts, price, price_change, pct_change, anomaly FROM $quote_ticks
