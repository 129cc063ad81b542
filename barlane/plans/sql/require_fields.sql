WITH sent AS (
    SELECT topic, msg_partition, msg_offset, list(field) AS keys FROM sent_members GROUP BY ALL
), lacking AS (
    SELECT topic, msg_partition, msg_offset,
           [lower(key) FOR key IN coalesce(keys, []) IF strlen(key) = length(key)] AS lowered,
           [key FOR key IN ['symbol', 'date', 'open', 'high', 'low', 'close', 'vwap']
            IF NOT list_contains(coalesce(keys, []), key)] AS absent
    FROM classified_messages
    LEFT JOIN sent USING (topic, msg_partition, msg_offset)
    WHERE reason = 'missing_field'
)
SELECT topic, msg_partition, msg_offset,
       array_to_string(absent, ',') AS missing,
       coalesce(array_to_string([key FOR key IN absent IF list_contains(lowered, key)], ','), '')
           AS miscased
FROM lacking
