-- Every two symbols that share a peer group and at least 30 days with a return.
WITH pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM symbol_universe AS a
    JOIN symbol_universe AS b ON a.peer_group = b.peer_group AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*)::INT AS days,
       if(min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return),
          corr(a.day_return, b.day_return), NULL) AS correlation
FROM pairs
JOIN bar_returns AS a ON a.symbol = symbol_a
JOIN bar_returns AS b ON b.symbol = symbol_b AND b.date = a.date
GROUP BY symbol_a, symbol_b
HAVING count(*) >= 30
