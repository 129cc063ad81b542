-- The last member under each key, as sent and as repaired, with what it converts to.
WITH variants AS (
    SELECT *, false AS repaired FROM sent_members
    UNION ALL
    SELECT * REPLACE (
               translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   AS field,
               CASE WHEN json_type <> 'string' OR lower(field) = 'symbol' THEN content
                    WHEN lower(field) = 'date'
                    THEN regexp_replace(content, '^(\d\d)-(\d\d)-(\d{4})$', '\3-\2-\1')
                    ELSE replace(content, ',', '')
               END AS content),
           true
    FROM sent_members
)
SELECT *,
       field IN ('open', 'high', 'low', 'close', 'vwap') AS is_price,
       is_price OR field IN ('symbol', 'date') AS declared,
       lower(regexp_replace(content, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS trimmed,
       CASE WHEN json_type = 'number' THEN try_cast(content AS DOUBLE)
            WHEN json_type = 'boolean' THEN if(content = 'true', 1, 0)
            WHEN json_type = 'string' AND regexp_full_match(
                regexp_replace(trimmed, '\d+(_\d+)*', '0', 'g'),
                '[+-]?((0\.?0?|\.0)(e[+-]?0)?|nan|inf|infinity)')
            THEN try_cast(replace(trimmed, '_', '') AS DOUBLE)
       END AS price,
       CASE WHEN json_type = 'string' AND regexp_full_match(content, '\d{4}-\d\d?-\d\d?')
                 AND content NOT LIKE '0000%'
            THEN try_cast(content AS DATE)
       END AS day,
       CASE WHEN NOT declared THEN 'unknown_field'
            WHEN json_type = 'null' THEN NULL
            WHEN field = 'date' AND day IS NULL THEN 'bad_date'
            WHEN is_price AND (price IS NULL OR json_type = 'boolean' OR contains(content, '_'))
            THEN 'bad_number'
       END AS misfit
FROM (
    SELECT * FROM variants
    QUALIFY place = max(place) OVER (PARTITION BY repaired, topic, msg_partition, msg_offset, field)
)
