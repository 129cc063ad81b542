SELECT topic, to_timestamp(epoch_us(msg_ts) // 3600000000 * 3600) AS hour_start,
       coalesce(reason, 'accepted') AS outcome, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM classified_messages
GROUP BY ALL
