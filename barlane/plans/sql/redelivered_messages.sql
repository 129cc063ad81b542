WITH steps AS (
    SELECT *, lag(next_offset) OVER (
               PARTITION BY group_name, topic, msg_partition ORDER BY commit_id) AS earlier
    FROM (SELECT DISTINCT * FROM offset_commits)
)
SELECT group_name, topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value, count(*) AS rewinds
FROM steps
JOIN topic_messages USING (topic, msg_partition)
WHERE next_offset < earlier AND msg_offset >= next_offset AND msg_offset < earlier
GROUP BY ALL
