WITH changes AS (
    SELECT *,
           [open, high, low, close, vwap] IS DISTINCT FROM lag([open, high, low, close, vwap])
               OVER (PARTITION BY symbol, date ORDER BY recency DESC) AS is_change
    FROM keyed_bars
), numbered AS (
    SELECT *,
           sum(is_change::INT) OVER (PARTITION BY symbol, date ORDER BY recency DESC)::INT
               AS version_no
    FROM changes
)
SELECT symbol, date, version_no, open, high, low, close, vwap, min(msg_ts) AS valid_from,
       lead(min(msg_ts)) OVER (PARTITION BY symbol, date ORDER BY version_no) AS valid_to,
       count(*) AS messages
FROM numbered
GROUP BY symbol, date, version_no, open, high, low, close, vwap
