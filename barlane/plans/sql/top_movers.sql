SELECT date, if(day_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY date, side ORDER BY abs(day_return) DESC, symbol)::INT
           AS place,
       symbol, close, day_return
FROM bar_returns
WHERE day_return <> 0
QUALIFY place <= 10
