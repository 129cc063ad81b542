SELECT symbol, date, open, high, low, close, vwap, msg_ts,
       lag(date) OVER history AS prev_date, lag(close) OVER history AS prev_close
FROM keyed_bars
WHERE recency = 1
WINDOW history AS (PARTITION BY symbol ORDER BY date)
QUALIFY lead(date) OVER history IS NULL
