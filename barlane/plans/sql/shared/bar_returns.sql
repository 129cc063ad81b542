-- The clean bars that have a previous one, with the return since then.
SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS day_return
FROM clean_bars
QUALIFY day_return IS NOT NULL
