WITH waits AS (
    SELECT topic, msg_partition, epoch_us(min(committed_at)) - epoch_us(msg_ts) AS wait
    FROM topic_messages
    JOIN offset_commits USING (topic, msg_partition)
    WHERE group_name = 'loader' AND next_offset > msg_offset
    GROUP BY topic, msg_partition, msg_offset, msg_ts
)
SELECT topic, msg_partition, count(*) AS messages,
       avg(wait) AS mean_wait_micros, max(wait) AS max_wait_micros
FROM waits
GROUP BY ALL
