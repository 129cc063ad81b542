SELECT symbol, date, open, high, low, close, vwap
FROM keyed_bars
ANTI JOIN daily_bars USING (symbol, date)
QUALIFY recency = max(recency) OVER (PARTITION BY symbol, date)
