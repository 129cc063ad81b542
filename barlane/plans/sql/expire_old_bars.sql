SELECT *, if(date < '2024-07-27', 'archive', 'live') AS store FROM daily_bars
