WITH days AS (
    SELECT cal_date AS date, row_number() OVER (ORDER BY cal_date) AS day_no
    FROM trading_calendar
    WHERE is_trading
), traded AS (
    SELECT * FROM clean_bars JOIN days USING (date)
), lives AS (
    SELECT symbol, date, day_no
    FROM (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM traded GROUP BY symbol)
    JOIN days ON date BETWEEN first_day AND last_day
)
SELECT lives.symbol, lives.date, close, traded.date AS source_date,
       (lives.day_no - traded.day_no)::INT AS days_stale
FROM lives
ASOF JOIN traded ON lives.symbol = traded.symbol AND lives.date >= traded.date
