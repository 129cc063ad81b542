SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value
FROM topic_messages
JOIN (SELECT * FROM positions WHERE group_name = 'loader') AS loader USING (topic, msg_partition)
LEFT JOIN (SELECT * FROM positions WHERE group_name = 'auditor') AS auditor
    USING (topic, msg_partition)
WHERE msg_offset < loader.next_offset AND coalesce(msg_offset >= auditor.next_offset, true)
