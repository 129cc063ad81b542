SELECT replies.symbol, replies.series, from_text, to_text, count(*) AS attempts,
       count(error) AS failures, last(error ORDER BY reply_id) AS last_error
FROM feed_replies AS replies
LEFT JOIN (SELECT * FROM reply_rows WHERE place = 0) USING (reply_id)
GROUP BY ALL
HAVING failures > 0
