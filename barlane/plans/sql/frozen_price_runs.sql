WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
               - row_number() OVER (PARTITION BY symbol, open, high, low, close, vwap ORDER BY date)
               AS island
    FROM clean_bars
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS bars, close
FROM islands
GROUP BY symbol, open, high, low, close, vwap, island
HAVING count(*) >= 3
