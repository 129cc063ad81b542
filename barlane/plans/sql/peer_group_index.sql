SELECT peer_group, date, count(*)::INT AS members,
       (count(*) FILTER (day_return > 0))::INT AS advancers,
       (count(*) FILTER (day_return < 0))::INT AS decliners,
       avg(day_return) AS mean_return,
       100 * product(1 + avg(day_return)) OVER (PARTITION BY peer_group ORDER BY date)
           AS index_level
FROM bar_returns
JOIN (SELECT DISTINCT symbol, peer_group FROM symbol_universe) USING (symbol)
WHERE peer_group IS NOT NULL
GROUP BY peer_group, date
