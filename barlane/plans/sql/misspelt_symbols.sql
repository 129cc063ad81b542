SELECT symbol, count(*) AS stored_rows,
       first(symbol) OVER (
           PARTITION BY lower(nfc_normalize(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
           ORDER BY count(*) DESC, symbol
       ) AS usual_symbol
FROM daily_bars
GROUP BY symbol
QUALIFY symbol <> usual_symbol
