SELECT symbol, date,
       if(count(*) OVER last_20 = 20, avg(close) OVER last_20, NULL) AS sma_20,
       if(count(*) OVER last_50 = 50, avg(close) OVER last_50, NULL) AS sma_50,
       if(count(day_return) OVER last_20 = 20, stddev_samp(day_return) OVER last_20, NULL)
           AS volatility_20,
       max(high) OVER last_65_days AS high_65d,
       min(low) OVER last_65_days AS low_65d
FROM clean_bars
LEFT JOIN (SELECT symbol, date, day_return FROM bar_returns) USING (symbol, date)
WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING),
       last_65_days AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 65 DAYS PRECEDING)
