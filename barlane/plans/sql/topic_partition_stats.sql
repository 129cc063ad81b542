SELECT topic, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(*) - count(msg_key) AS keyless,
       count(*) - count(msg_value) AS tombstones,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM topic_messages
GROUP BY topic, msg_partition
