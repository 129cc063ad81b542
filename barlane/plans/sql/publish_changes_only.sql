SELECT symbol, date, fed.open, fed.high, fed.low, fed.close, fed.vwap,
       if(sent.recency IS NULL, 'new', 'changed') AS change
FROM feed_bars AS fed
LEFT JOIN (SELECT * FROM keyed_bars WHERE recency = 1) AS sent USING (symbol, date)
WHERE is_listed AND date BETWEEN '2024-08-27' AND '2024-10-31'
  AND fed.open + fed.high + fed.low + fed.close + fed.vwap IS NOT NULL
  AND [fed.open, fed.high, fed.low, fed.close, fed.vwap]
      IS DISTINCT FROM [sent.open, sent.high, sent.low, sent.close, sent.vwap]
