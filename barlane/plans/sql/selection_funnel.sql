SELECT symbol,
       CASE WHEN NOT is_listed THEN 'not_in_universe'
            WHEN series IS DISTINCT FROM 'EQ' THEN 'other_series'
            WHEN date IS NULL THEN 'bad_date'
            WHEN date < '2024-08-27' THEN 'too_old'
            WHEN date > '2024-10-31' THEN 'too_new'
            ELSE 'selected'
       END AS verdict,
       count(*) AS feed_rows
FROM feed_rows
GROUP BY ALL
