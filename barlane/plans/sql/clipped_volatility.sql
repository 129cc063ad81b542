WITH RECURSIVE passes AS (
    SELECT symbol, 0 AS pass, count(*) AS total, list(day_return) AS moves
    FROM bar_returns
    GROUP BY symbol
    HAVING count(*) >= 30
    UNION ALL
    SELECT symbol, pass + 1, total, [x FOR x IN moves IF abs(x - mean) <= 3 * deviation] AS inliers
    FROM (SELECT *, list_avg(moves) AS mean, list_stddev_samp(moves) AS deviation FROM passes)
    WHERE len(inliers) < len(moves)
)
SELECT symbol, pass AS rounds, len(moves)::INT AS kept, (total - kept)::INT AS removed,
       list_avg(moves) AS mean_return, list_stddev_samp(moves) AS volatility
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY symbol)
