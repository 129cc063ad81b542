-- Each non-empty object as a bar, as sent and as repaired, with counts of what is wrong with it.
SELECT repaired, topic, msg_partition, msg_offset,
       count(*) AS key_count,
       count(*) FILTER (declared) AS declared_keys,
       count(price) FILTER (is_price) AS converted_prices,
       list(misfit) AS misfits,
       any_value(content) FILTER (field = 'symbol') AS symbol,
       any_value(day) FILTER (field = 'date') AS date,
       any_value(price) FILTER (field = 'open') AS open,
       any_value(price) FILTER (field = 'high') AS high,
       any_value(price) FILTER (field = 'low') AS low,
       any_value(price) FILTER (field = 'close') AS close,
       any_value(price) FILTER (field = 'vwap') AS vwap
FROM converted_members
GROUP BY ALL
