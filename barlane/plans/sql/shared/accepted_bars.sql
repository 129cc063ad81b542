-- The bars that the tolerant ingest loads, with each message's position and time.
SELECT * EXCLUDE (msg_value, reason, refusal) FROM classified_messages WHERE reason IS NULL
