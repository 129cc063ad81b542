-- The stored rows without nulls whose prices are all finite and positive.
SELECT * FROM daily_bars
WHERE COLUMNS(*) IS NOT NULL
  AND list_bool_and([isfinite(p) AND p > 0 FOR p IN [open, high, low, close, vwap]])
