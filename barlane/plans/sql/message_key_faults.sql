SELECT topic, msg_key, count(*) AS messages, count(DISTINCT msg_partition) AS partitions,
       count(*) FILTER (reason IS NULL AND encode(symbol) IS DISTINCT FROM msg_key) AS foreign_bars
FROM classified_messages
JOIN topic_messages USING (topic, msg_partition, msg_offset)
WHERE msg_key IS NOT NULL
GROUP BY ALL
HAVING partitions > 1 OR foreign_bars > 0
