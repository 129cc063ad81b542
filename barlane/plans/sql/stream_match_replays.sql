SELECT replay.msg_partition, replay.msg_offset, replay.msg_ts,
       count(original.msg_ts) AS originals, max(original.msg_ts) AS last_original_ts
FROM (SELECT * FROM topic_messages WHERE topic = 'bars_replay') AS replay
LEFT JOIN (SELECT * FROM topic_messages WHERE topic = 'bars') AS original
    ON original.msg_value = replay.msg_value
    AND epoch_us(replay.msg_ts) - epoch_us(original.msg_ts) BETWEEN 0 AND 86400000000
GROUP BY ALL
