SELECT *
FROM clean_bars
JOIN (
    SELECT symbol, date, count(*) AS source_rows,
           count(DISTINCT [open, high, low, close, vwap]) AS versions
    FROM usable_rows
    GROUP BY ALL
) USING (symbol, date)
