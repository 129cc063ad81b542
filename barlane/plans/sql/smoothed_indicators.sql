WITH steps AS (
    SELECT symbol, date, close,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS close_before,
           close - close_before AS change,
           greatest(abs(high - low), abs(high - close_before), abs(low - close_before))
               AS true_range
    FROM clean_bars
), histories AS (
    SELECT symbol, date, list(close) OVER so_far AS closes, list(true_range) OVER so_far AS ranges,
           list(greatest(change, 0)) FILTER (change IS NOT NULL) OVER so_far AS rises,
           list(greatest(-change, 0)) FILTER (change IS NOT NULL) OVER so_far AS falls
    FROM steps
    WINDOW so_far AS (PARTITION BY symbol ORDER BY date)
), smoothed AS (
    SELECT symbol, date,
           list_reduce(closes, lambda mean, x: 2 / 13 * x + 11 / 13 * mean) AS ema_12,
           list_reduce(closes, lambda mean, x: 2 / 27 * x + 25 / 27 * mean) AS ema_26,
           list_reduce(rises, lambda mean, x: x / 14 + 13 / 14 * mean) AS rise,
           list_reduce(falls, lambda mean, x: x / 14 + 13 / 14 * mean) AS fall,
           list_reduce(ranges, lambda mean, x: x / 14 + 13 / 14 * mean) AS atr_14
    FROM histories
)
SELECT symbol, date, ema_12, ema_26, 100 * rise / nullif(rise + fall, 0) AS rsi_14, atr_14
FROM smoothed
