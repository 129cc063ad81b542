WITH versions AS (
    SELECT symbol, date, count(*) AS copies, count(*) OVER (PARTITION BY symbol, date) AS siblings
    FROM accepted_bars
    GROUP BY symbol, date, open, high, low, close, vwap
)
SELECT symbol, sum(copies)::BIGINT AS messages, count(DISTINCT [date]) AS bar_days,
       count(*) AS versions, messages - count(*) AS repeats,
       count(DISTINCT [date]) FILTER (siblings > 1) AS revised_days, max(copies) AS max_copies
FROM versions
GROUP BY symbol
