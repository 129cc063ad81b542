SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value,
       make_timestamp(epoch_us(msg_ts))::DATE AS msg_day
FROM topic_messages
WHERE topic = 'bars'
