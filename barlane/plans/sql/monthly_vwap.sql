SELECT symbol, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS bars,
       sum(ch_tot_traded_qty)::BIGINT AS quantity, sum(vwap * ch_tot_traded_qty) AS turnover,
       turnover / quantity AS vwap
FROM (SELECT * FROM feed_bars WHERE isfinite(vwap) AND vwap > 0 AND ch_tot_traded_qty > 0)
GROUP BY symbol, month_start
