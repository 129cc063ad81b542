WITH counts AS (
    SELECT topic, to_timestamp((epoch_us(msg_ts) // 3600000000 - back) * 3600) AS window_start,
           reason, count(*) AS size
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM classified_messages)
    GROUP BY ALL
)
SELECT topic, window_start, sum(size)::BIGINT AS messages,
       (sum(size) FILTER (reason IS NOT NULL))::BIGINT AS rejected,
       first(reason ORDER BY size DESC, reason) FILTER (reason IS NOT NULL) AS top_reason
FROM counts
GROUP BY topic, window_start
HAVING messages >= 20 AND rejected * 5 > messages
