WITH lags AS (
    SELECT topic, msg_partition,
           epoch_us(max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
               - epoch_us(msg_ts) AS late
    FROM topic_messages
)
SELECT topic, msg_partition,
       CASE WHEN late = 0 THEN 'on_time'
            WHEN late <= 60e6 THEN 'minute'
            WHEN late <= 3600e6 THEN 'hour'
            WHEN late <= 86400e6 THEN 'day'
            ELSE 'longer'
       END AS band,
       count(*) AS messages, max(late) AS max_late_micros
FROM lags
GROUP BY ALL
