SELECT symbol, date, close, lag(date) OVER history AS prev_date,
       close / lag(close) OVER history - 1 AS day_return,
       open / lag(close) OVER history - 1 AS open_gap,
       (high - low) / close AS day_range,
       close / vwap - 1 AS vwap_premium
FROM clean_bars
WINDOW history AS (PARTITION BY symbol ORDER BY date)
