SELECT topic, msg_partition, msg_offset, bars.symbol, date, open, high, low, close, vwap,
       if(listed.symbol IS NULL, 'unlisted', 'listed') AS route, peer_group
FROM accepted_bars AS bars
LEFT JOIN (SELECT symbol, min(peer_group) AS peer_group FROM symbol_universe GROUP BY symbol)
    AS listed ON listed.symbol = bars.symbol
