SELECT DISTINCT id, user_id, date, amount, description, category, ingested_at
FROM transactions
WHERE date IS NOT NULL AND amount IS NOT NULL
