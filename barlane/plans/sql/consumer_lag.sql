WITH steps AS (
    SELECT *,
           next_offset < lag(next_offset) OVER (
               PARTITION BY group_name, topic, msg_partition ORDER BY commit_id) AS is_rewind
    FROM offset_commits
), readers AS (
    SELECT group_name, topic, msg_partition, arg_max(next_offset, commit_id) AS next_offset,
           count(*) FILTER (is_rewind) AS rewind_count
    FROM steps
    GROUP BY ALL
), places AS (
    SELECT unnest((SELECT list(DISTINCT group_name) FROM readers)) AS group_name,
           topic, msg_partition
    FROM (SELECT DISTINCT topic, msg_partition FROM topic_messages)
    UNION
    SELECT group_name, topic, msg_partition FROM readers
)
SELECT group_name, topic, msg_partition, next_offset, coalesce(rewind_count, 0) AS rewinds,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS pending,
       min(msg_ts) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS oldest_pending_ts,
       coalesce(next_offset < min(msg_offset), false) AS expired
FROM places
LEFT JOIN readers USING (group_name, topic, msg_partition)
LEFT JOIN topic_messages USING (topic, msg_partition)
GROUP BY group_name, topic, msg_partition, next_offset, rewind_count
