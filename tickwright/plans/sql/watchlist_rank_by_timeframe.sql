SELECT watchlist_id, timeframe, pos, symbol, label, confidence, place FROM $placed_entries
