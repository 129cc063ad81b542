WITH days AS (
    SELECT cal_date AS date, row_number() OVER (ORDER BY cal_date DESC) - 1 AS later_days
    FROM trading_calendar
    WHERE is_trading AND cal_date <= '2024-09-30'
)
SELECT symbol, max(date) AS last_date, min(later_days)::INT AS days_behind,
       (count(DISTINCT date) FILTER (date >= '2024-07-27'))::INT AS window_days,
       CASE WHEN last_date IS NULL THEN 'never_loaded'
            WHEN days_behind = 0 THEN 'fresh'
            ELSE 'stale'
       END AS status
FROM listed_symbols
LEFT JOIN (SELECT * FROM daily_bars JOIN days USING (date)) USING (symbol)
GROUP BY symbol
