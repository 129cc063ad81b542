SELECT symbol, date,
       coalesce(fed.open, held.open) AS open, coalesce(fed.high, held.high) AS high,
       coalesce(fed.low, held.low) AS low, coalesce(fed.close, held.close) AS close,
       coalesce(fed.vwap, held.vwap) AS vwap,
       CASE WHEN held.close IS NULL THEN 'inserted'
            WHEN fed.close IS NULL THEN 'kept'
            WHEN [fed.open, fed.high, fed.low, fed.close, fed.vwap]
                 = [held.open, held.high, held.low, held.close, held.vwap] THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM clean_bars AS held
FULL JOIN (
    SELECT * FROM feed_bars
    WHERE is_listed
      AND len([p FOR p IN [open, high, low, close, vwap] IF isfinite(p) AND p > 0]) = 5
) AS fed USING (symbol, date)
