SELECT * FROM $newest_prices
