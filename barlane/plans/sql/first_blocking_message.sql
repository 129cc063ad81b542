WITH blockers AS (
    SELECT topic, msg_partition, msg_offset, reason, msg_value, count(*) OVER log AS blockers
    FROM loader_backlog
    WHERE reason <> 'missing_field'
    WINDOW log AS (PARTITION BY topic, msg_partition)
    QUALIFY msg_offset = min(msg_offset) OVER log
)
SELECT topic, msg_partition, blockers.msg_offset, blockers.reason, blockers.msg_value,
       count(*) FILTER (bars.msg_offset < blockers.msg_offset) AS bars_before,
       count(*) FILTER (bars.msg_offset > blockers.msg_offset) AS bars_behind,
       blockers.blockers
FROM blockers
LEFT JOIN (SELECT * FROM loader_backlog WHERE reason IS NULL) AS bars USING (topic, msg_partition)
GROUP BY ALL
