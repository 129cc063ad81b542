WITH shifts AS (
    SELECT symbol, date, lag(date) OVER history AS prev_date,
           close / lag(close) OVER history AS step,
           median(close) OVER later / median(close) OVER earlier AS shift,
           if(shift >= 1, round(shift), 1 / round(1 / shift)) AS factor
    FROM clean_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date),
           earlier AS (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           later AS (history ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER earlier = 3 AND count(*) OVER later = 3
)
SELECT symbol, date, factor,
       EXISTS (
           SELECT * FROM corporate_actions AS notice
           WHERE notice.symbol = shifts.symbol AND ex_date > prev_date AND ex_date <= date
             AND action_type = 'split' AND shares_before > 0 AND shares_after > 0
       ) AS is_announced
FROM shifts
WHERE factor <> 1 AND abs(step / factor - 1) <= 0.15 AND abs(shift / factor - 1) <= 0.15
