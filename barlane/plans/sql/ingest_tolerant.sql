SELECT symbol, date, open, high, low, close, vwap FROM classified_messages WHERE reason IS NULL
UNION ALL BY NAME
SELECT msg_value, reason FROM classified_messages WHERE reason IS NOT NULL
