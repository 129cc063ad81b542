SELECT symbol, count(*)::INT AS days,
       if(min(market) < max(market), regr_slope(day_return, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(day_return, market), NULL) AS alpha
FROM (SELECT *, median(day_return) OVER (PARTITION BY date) AS market FROM bar_returns)
GROUP BY symbol
HAVING count(*) >= 30
