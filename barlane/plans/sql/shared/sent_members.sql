-- Every member of every JSON object, repeated keys included, with its place in the text.
SELECT topic, msg_partition, msg_offset, msg_ts,
       member.id AS place,
       member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(member.type)
       END AS json_type,
       member.value ->> '$' AS content
FROM message_texts, json_each(if(json_type = 'object', text, NULL)) AS member
