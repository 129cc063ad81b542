-- The history under the bar's names; date is null unless the text is exactly a real day.
SELECT seq, symbol, series, ch_timestamp,
       if(regexp_full_match(ch_timestamp, '\d{4}-\d\d-\d\d') AND ch_timestamp >= '0001',
          try_cast(ch_timestamp AS DATE), NULL) AS date,
       ch_opening_price AS open, ch_trade_high_price AS high, ch_trade_low_price AS low,
       ch_closing_price AS close, vwap, ch_tot_traded_qty, updated_at,
       coalesce(symbol IN (SELECT symbol FROM listed_symbols), false) AS is_listed
FROM feed_history
