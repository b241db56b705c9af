SELECT id, user_id, date, amount, description, category, ingested_at, count(*) AS copies
FROM transactions
GROUP BY ALL
HAVING count(*) >= 2
