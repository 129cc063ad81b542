SELECT topic, msg_partition, msg_key, msg_offset, msg_ts, msg_value,
       count(*) OVER same_key - 1 AS superseded
FROM topic_messages
WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, msg_partition, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
