SELECT symbol, date, open, high, low, close, vwap FROM accepted_bars
