-- The classified messages that the loader group has yet to read.
SELECT messages.*
FROM classified_messages AS messages
LEFT JOIN (SELECT * FROM positions WHERE group_name = 'loader') USING (topic, msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
