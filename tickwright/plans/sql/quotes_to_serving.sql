SELECT symbol, ts, name, price, price_change, pct_change, volume, tick_date, tick_hour, source
FROM $publish_ticks
WHERE symbol <> '' AND pct_change IS NOT NULL
    AND quote_id IN (SELECT quote_id FROM feed_quotes WHERE send_status = 200)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY quote_id DESC) = 1
