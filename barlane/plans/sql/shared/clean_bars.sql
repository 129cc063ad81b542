-- The best usable row per symbol and date.
SELECT * FROM usable_rows
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY close DESC, open DESC, high DESC, low DESC, vwap DESC
) = 1
