SELECT symbol, period, date_trunc(period, date)::DATE AS period_start,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, count(*)::INT AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM clean_bars)
GROUP BY ALL
