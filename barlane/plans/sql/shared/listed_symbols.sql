-- Each symbol of the universe once.
SELECT DISTINCT symbol FROM symbol_universe WHERE symbol IS NOT NULL
