SELECT topic, msg_partition, msg_offset, field, misfit AS reason
FROM converted_members
WHERE NOT repaired AND misfit IS NOT NULL
