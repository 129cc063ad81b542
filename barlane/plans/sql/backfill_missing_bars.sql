SELECT symbol, date, open, high, low, close, vwap
FROM feed_bars
ANTI JOIN daily_bars USING (symbol, date)
WHERE is_listed AND date <= '2024-09-30'
  AND len([p FOR p IN [open, high, low, close, vwap] IF isfinite(p) AND p > 0]) = 5
