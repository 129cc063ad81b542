-- The clean bars, restated for later share splits.
WITH splits AS (
    SELECT * FROM corporate_actions
    WHERE action_type = 'split' AND shares_before > 0 AND shares_after > 0
    QUALIFY action_id = max(action_id) OVER (PARTITION BY symbol, ex_date)
), factors AS (
    SELECT bars.*, coalesce(product(shares_before / shares_after), 1) AS factor
    FROM clean_bars AS bars
    LEFT JOIN splits ON splits.symbol = bars.symbol AND ex_date > date
    GROUP BY ALL
)
SELECT symbol, date, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, vwap * factor AS vwap, factor
FROM factors
