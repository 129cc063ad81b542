SELECT symbol, date, count(*) AS bar_rows
FROM (SELECT symbol, date FROM daily_bars UNION ALL SELECT symbol, date FROM accepted_bars)
GROUP BY ALL
