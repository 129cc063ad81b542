WITH checked AS (
    SELECT symbol, date, count(*) OVER (PARTITION BY symbol) AS symbol_rows,
           [open, high, low, close, vwap] AS prices,
           isfinite(high) AND isfinite(low) AS has_range,
           [
               if(symbol IS NULL OR date IS NULL, 'null_key', NULL),
               if(list_count(prices) < 5, 'null_price', NULL),
               if(len([p FOR p IN prices IF NOT isfinite(p)]) > 0, 'not_finite', NULL),
               if(len([p FOR p IN prices IF isfinite(p) AND p <= 0]) > 0, 'not_positive', NULL),
               if(has_range AND high < low, 'high_below_low', NULL),
               if(has_range AND low <= high AND len([p FOR p IN [open, close, vwap]
                  IF isfinite(p) AND p NOT BETWEEN low AND high]) > 0, 'outside_range', NULL),
               if(date IS NOT NULL AND is_trading IS NOT TRUE, 'not_trading_day', NULL)
           ] AS rules
    FROM daily_bars
    LEFT JOIN trading_calendar ON cal_date = date
)
SELECT symbol, rule, count(*) AS bad_rows, symbol_rows,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
GROUP BY ALL
