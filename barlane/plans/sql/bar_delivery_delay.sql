SELECT symbol, date, min(updated_at) AS feed_ts, min(msg_ts) AS topic_ts,
       epoch_us(topic_ts) - epoch_us(feed_ts) AS delay_micros
FROM feed_rows
LEFT JOIN accepted_bars USING (symbol, date)
WHERE is_listed AND series = 'EQ' AND date BETWEEN '2024-10-01' AND '2024-10-31'
GROUP BY symbol, date
