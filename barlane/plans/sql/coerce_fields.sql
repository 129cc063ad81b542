SELECT topic, msg_partition, msg_offset, field, json_type, price
FROM converted_members
JOIN converted_objects USING (repaired, topic, msg_partition, msg_offset)
WHERE NOT repaired AND declared_keys = 7 AND is_price AND json_type <> 'number'
