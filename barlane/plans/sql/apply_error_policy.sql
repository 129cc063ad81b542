WITH outcomes AS (
    SELECT 'passthrough' AS policy, topic, refusal AS fault FROM classified_messages
    UNION ALL
    SELECT unnest(['validated', 'tolerant']), topic, reason FROM classified_messages
)
SELECT policy, topic, coalesce(fault, 'none') AS reason,
       CASE WHEN fault IS NULL THEN 'load'
            WHEN fault = 'missing_field' THEN 'drop'
            WHEN policy = 'tolerant' THEN 'skip'
            ELSE 'fail'
       END AS action,
       count(*) AS messages
FROM outcomes
GROUP BY ALL
