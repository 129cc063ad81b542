SELECT * FROM feed_history
WHERE seq IN (SELECT seq FROM feed_rows WHERE date BETWEEN '2024-08-27' AND '2024-10-31')
