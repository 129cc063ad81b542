WITH RECURSIVE missing AS (
    SELECT symbol, cal_date AS date
    FROM listed_symbols
    JOIN trading_calendar ON is_trading AND cal_date <= '2024-09-30'
    EXCEPT
    SELECT symbol, date FROM daily_bars
), starts AS (
    SELECT symbol, 1 AS request_no, min(date) AS first_day FROM missing GROUP BY symbol
    UNION ALL
    SELECT symbol, request_no + 1, min(date)
    FROM starts
    JOIN missing USING (symbol)
    WHERE date > first_day + 65
    GROUP BY symbol, request_no
)
SELECT symbol, request_no, strftime(min(date), '%d-%m-%Y') AS from_text,
       strftime(max(date), '%d-%m-%Y') AS to_text, count(*)::INT AS missing_days
FROM starts
JOIN missing USING (symbol)
WHERE date BETWEEN first_day AND first_day + 65
GROUP BY symbol, request_no
