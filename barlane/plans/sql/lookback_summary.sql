WITH recent AS (
    SELECT *, 1 - close / max(close) OVER (PARTITION BY symbol ORDER BY date) AS drawdown
    FROM clean_bars
    JOIN listed_symbols USING (symbol)
    WHERE date BETWEEN '2024-07-27' AND '2024-09-30'
)
SELECT symbol, count(*)::INT AS bars, first(close ORDER BY date) AS first_close,
       last(close ORDER BY date) AS last_close, last_close / first_close - 1 AS total_return,
       max(high) AS high, min(low) AS low, max(drawdown) AS max_drawdown,
       first(date ORDER BY drawdown DESC, date) AS trough_date
FROM recent
GROUP BY symbol
