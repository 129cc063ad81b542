SELECT * FROM reply_rows
