SELECT topic, msg_partition, msg_offset, rejected.reason AS old_reason,
       mended.symbol, mended.date, mended.open, mended.high, mended.low, mended.close, mended.vwap
FROM classified_messages AS rejected
JOIN converted_objects AS mended USING (topic, msg_partition, msg_offset)
WHERE rejected.reason IS NOT NULL AND repaired
  AND declared_keys = 7 AND converted_prices = 5 AND NOT list_contains(misfits, 'bad_date')
