SELECT symbol, ch_timestamp AS date, open, high, low, close, vwap FROM feed_rows
