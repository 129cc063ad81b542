WITH marked AS (
    SELECT *,
           lag(msg_ts) OVER (PARTITION BY topic, msg_key ORDER BY msg_ts) AS previous_ts,
           epoch_us(msg_ts) - epoch_us(previous_ts) > 300000000 AS follows_pause
    FROM topic_messages
    WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_pause) OVER (PARTITION BY topic, msg_key ORDER BY msg_ts)
               AS pauses
    FROM marked
)
SELECT topic, msg_key, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS messages
FROM numbered
GROUP BY topic, msg_key, pauses
