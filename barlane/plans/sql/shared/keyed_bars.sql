-- The accepted bars with a symbol and a date; recency 1 marks the newest message of each bar.
SELECT *,
       row_number() OVER (
           PARTITION BY symbol, date
           ORDER BY msg_ts DESC, topic DESC, msg_partition DESC, msg_offset DESC
       ) AS recency
FROM accepted_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL
