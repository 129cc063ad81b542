WITH compared AS (
    SELECT symbol, date, count(is_held) AS stored_rows, count(seq) AS fed_rows,
           count(*) FILTER (is_held AND seq IS NOT NULL
               AND [fed.open, fed.high, fed.low, fed.close, fed.vwap]
                   IS NOT DISTINCT FROM [held.open, held.high, held.low, held.close, held.vwap]
           ) AS matching_rows
    FROM (SELECT *, true AS is_held FROM daily_bars) AS held
    FULL JOIN feed_bars AS fed USING (symbol, date)
    GROUP BY ALL
)
SELECT symbol, date,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN fed_rows = 0 THEN 'unexpected'
            WHEN matching_rows = 0 THEN 'different'
            WHEN matching_rows < stored_rows THEN 'mixed'
       END AS status,
       stored_rows, matching_rows
FROM compared
JOIN listed_symbols USING (symbol)
WHERE date <= '2024-09-30' AND status IS NOT NULL
