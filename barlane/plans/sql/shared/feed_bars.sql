-- The equity bar that the feed delivered last for each symbol and day.
SELECT * FROM feed_rows
WHERE series = 'EQ' AND symbol IS NOT NULL AND date IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, date)
