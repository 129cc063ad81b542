SELECT symbol, date, open, high, low, close, vwap
FROM feed_rows
JOIN (VALUES (DATE '2024-10-24'), (DATE '2024-10-31')) AS runs (as_of)
    ON date BETWEEN as_of - 65 AND as_of
WHERE is_listed AND series = 'EQ' AND open + high + low + close + vwap IS NOT NULL
