SELECT bars.*, coalesce(current_symbol, bars.symbol) AS current_symbol
FROM clean_bars AS bars
ASOF LEFT JOIN resolved_renames AS renames ON renames.symbol = bars.symbol AND date < ex_date
