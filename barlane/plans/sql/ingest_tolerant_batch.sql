SELECT symbol, date, open, high, low, close, vwap FROM loader_backlog WHERE reason IS NULL
UNION ALL BY NAME
SELECT msg_value, reason FROM loader_backlog WHERE reason IS NOT NULL
