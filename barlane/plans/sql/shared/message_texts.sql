-- Each message with its text and either its JSON type or the error that makes it unreadable.
-- DuckDB also takes trailing commas and loose spellings of NaN, so the text outside strings is
-- checked for those.
WITH texts AS (
    SELECT *,
           try(decode(msg_value)) AS text,
           regexp_replace(text, '"([^"\\]|\\.)*"|NaN|-?Infinity|true|false|null', '"', 'g') AS bare,
           CASE WHEN msg_value IS NULL THEN 'null_payload'
                WHEN text IS NULL THEN 'bad_utf8'
                WHEN NOT json_valid(text) OR regexp_matches(bare, ',\s*[\]}]|[nN]|-"')
                THEN 'bad_json'
           END AS error
    FROM topic_messages
)
SELECT * EXCLUDE (bare),
       CASE json_type(if(error IS NULL, text, NULL))
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
           ELSE lower(json_type(if(error IS NULL, text, NULL)))
       END AS json_type
FROM texts
