WITH arrived AS (
    SELECT topic, msg_partition, msg_offset
    FROM topic_messages
    QUALIFY max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
        <= TIMESTAMPTZ '2024-10-16 00:00:00+00'
)
SELECT symbol, date, open, high, low, close, vwap, msg_ts
FROM keyed_bars
SEMI JOIN arrived USING (topic, msg_partition, msg_offset)
QUALIFY recency = min(recency) OVER (PARTITION BY symbol, date)
