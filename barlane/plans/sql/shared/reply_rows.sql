-- Each reply's bars up to the first bad one, and a row at place 0 for a reply that failed.
WITH bodies AS (
    SELECT reply_id, symbol, series, http_status,
           if(http_status = 200 AND json_valid(body), body, NULL) -> '$.data' AS data,
           coalesce(json_type(data) = 'ARRAY', false) AS has_array
    FROM feed_replies
), elements AS (
    SELECT reply_id, symbol, series, element.key::INT + 1 AS place, element.value AS bar,
           bool_and(list_has_all(json_keys(bar), [
               'CH_TIMESTAMP', 'CH_OPENING_PRICE', 'CH_TRADE_HIGH_PRICE', 'CH_TRADE_LOW_PRICE',
               'CH_CLOSING_PRICE', 'VWAP'
           ])) OVER (PARTITION BY reply_id ORDER BY place) AS is_kept
    FROM bodies, json_each(if(has_array, data, NULL)) AS element
), bars AS (
    SELECT *,
           [if(json_type(price) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(price AS DOUBLE), NULL)
            FOR price IN json_extract(bar, [
                'CH_OPENING_PRICE', 'CH_TRADE_HIGH_PRICE', 'CH_TRADE_LOW_PRICE',
                'CH_CLOSING_PRICE', 'VWAP'
            ])] AS prices
    FROM elements
    WHERE is_kept
)
SELECT reply_id, place, symbol, series,
       if(json_type(bar, 'CH_TIMESTAMP') = 'VARCHAR', bar ->> 'CH_TIMESTAMP', NULL) AS date,
       prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close, prices[5] AS vwap
FROM bars
UNION ALL BY NAME
SELECT reply_id, 0 AS place, symbol, series,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT has_array THEN 'bad_body'
            ELSE 'bad_row'
       END AS error
FROM bodies
WHERE NOT has_array OR reply_id IN (SELECT reply_id FROM elements WHERE NOT is_kept)
