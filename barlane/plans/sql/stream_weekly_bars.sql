WITH counted AS (
    SELECT * FROM keyed_bars
    WHERE list_bool_and([isfinite(p) AND p > 0 FOR p IN [open, high, low, close, vwap]])
    QUALIFY recency = min(recency) OVER (PARTITION BY symbol, date)
)
SELECT symbol, date_trunc('week', date)::DATE AS week_start,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, count(*)::INT AS bars
FROM counted
GROUP BY ALL
