SELECT symbol, date, close, median(close) OVER around AS local_median, close / local_median AS ratio
FROM clean_bars
WINDOW around AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 6 AND (ratio > 1.25 OR ratio < 0.8)
