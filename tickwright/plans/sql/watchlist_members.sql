SELECT DISTINCT watchlist_id, symbol FROM $watchlist_entries
