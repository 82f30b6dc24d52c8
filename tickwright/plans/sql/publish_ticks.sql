SELECT quote_id, session_id, symbol, name, price, price_change, pct_change, volume, ts,
    strftime(ts, '%Y-%m-%d') AS tick_date, strftime(ts, '%H') AS tick_hour,
    strftime(ts, '%M') AS tick_minute, coalesce(source, 'simulator') AS source
FROM $quote_ticks LEFT JOIN feed_sessions USING (session_id)
