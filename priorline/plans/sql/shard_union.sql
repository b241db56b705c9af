WITH {{transactions}}
SELECT id, user_id, date, amount, description, category, ingested_at FROM txn_union
