WITH fresh AS (
    SELECT symbol, date, open, high, low, close, vwap
    FROM feed_bars
    WHERE is_listed AND date BETWEEN '2024-07-27' AND '2024-09-30'
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM daily_bars
WHERE (symbol IN (SELECT symbol FROM fresh) AND date BETWEEN '2024-07-27' AND '2024-09-30')
    IS NOT TRUE
