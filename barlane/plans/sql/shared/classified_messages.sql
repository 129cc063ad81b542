-- Each message with its bar, the validating ingest's reason and the passthrough ingest's refusal.
SELECT topic, msg_partition, msg_offset, msg_ts, msg_value,
       symbol, date, open, high, low, close, vwap,
       CASE WHEN error IS NOT NULL THEN error
            WHEN json_type IN ('number', 'boolean', 'null') THEN 'not_object'
            WHEN declared_keys IS DISTINCT FROM 7 THEN 'missing_field'
            WHEN converted_prices < 5 THEN 'bad_number'
            WHEN list_contains(misfits, 'bad_date') THEN 'bad_date'
       END AS reason,
       CASE WHEN error IS NOT NULL THEN error
            WHEN json_type <> 'object' THEN 'not_object'
            WHEN list_contains(misfits, 'bad_number') THEN 'bad_number'
            WHEN list_contains(misfits, 'unknown_field') THEN 'unknown_field'
            WHEN list_contains(misfits, 'bad_date') THEN 'bad_date'
       END AS refusal
FROM message_texts
LEFT JOIN (SELECT * FROM converted_objects WHERE NOT repaired)
    USING (topic, msg_partition, msg_offset)
