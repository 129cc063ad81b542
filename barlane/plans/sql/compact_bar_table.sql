SELECT DISTINCT *, coalesce(strftime(date, '%Y-%m'), 'none') AS bar_month FROM daily_bars
