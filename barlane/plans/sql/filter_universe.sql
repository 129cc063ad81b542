SELECT * FROM feed_history WHERE series = 'EQ' AND symbol IN (SELECT symbol FROM listed_symbols)
