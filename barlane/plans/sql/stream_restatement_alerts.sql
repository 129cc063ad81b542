SELECT topic, msg_partition, msg_offset, symbol, date, sent.close,
       min(held.close) AS stored_min, max(held.close) AS stored_max
FROM accepted_bars AS sent
JOIN daily_bars AS held USING (symbol, date)
WHERE isfinite(sent.close) AND isfinite(held.close)
GROUP BY topic, msg_partition, msg_offset, symbol, date, sent.close
HAVING bool_and(held.close <> sent.close)
