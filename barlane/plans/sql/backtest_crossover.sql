WITH tested AS (
    SELECT symbol, date, close / lag(close) OVER history AS growth,
           avg(close) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) > 1.000000001
               * avg(close) OVER (history ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS held
    FROM adjusted_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
    QUALIFY row_number() OVER history > 50
), opened AS (
    SELECT *, held AND NOT lag(held, 1, false) OVER (PARTITION BY symbol ORDER BY date) AS is_trade
    FROM tested
)
SELECT symbol, date, held, product(if(held, growth, 1)) OVER history AS equity,
       product(growth) OVER history AS hold_equity, (count_if(is_trade) OVER history)::INT AS trades
FROM opened
WINDOW history AS (PARTITION BY symbol ORDER BY date)
