WITH answers AS (
    SELECT symbol, max(reply_id) AS reply_id
    FROM feed_replies
    JOIN listed_symbols USING (symbol)
    WHERE series = 'EQ' AND from_text = '27-08-2024' AND to_text = '31-10-2024'
    GROUP BY symbol
)
SELECT symbol, date, open, high, low, close, vwap, error
FROM reply_rows
WHERE reply_id IN (SELECT reply_id FROM answers)
UNION ALL BY NAME
SELECT symbol, 'no_reply' AS error FROM listed_symbols ANTI JOIN answers USING (symbol)
