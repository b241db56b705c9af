WITH {{transactions}},
r AS (
    SELECT CASE WHEN isnan(id) THEN NULL ELSE id END AS id, user_id, date, amount, description, category, ingested_at
    FROM txn_union
),
keyed AS (
    SELECT id, user_id, date, amount, description, category, ingested_at, 1 AS copies FROM r WHERE id IS NOT NULL
    UNION ALL
    SELECT id, user_id, date, amount, description, category, ingested_at, count(*) FROM r WHERE id IS NULL GROUP BY ALL
),
numbered AS (SELECT *, CASE WHEN id IS NULL THEN row_number() OVER () END AS own FROM keyed)
SELECT id, user_id,
       first(date ORDER BY ingested_at DESC NULLS LAST, date DESC) FILTER (WHERE date IS NOT NULL) AS date,
       first(amount ORDER BY ingested_at DESC NULLS LAST, amount DESC) FILTER (WHERE amount IS NOT NULL) AS amount,
       first(description ORDER BY ingested_at DESC NULLS LAST, description DESC) FILTER (WHERE description IS NOT NULL) AS description,
       first(category ORDER BY ingested_at DESC NULLS LAST, category DESC) FILTER (WHERE category IS NOT NULL) AS category,
       min(ingested_at) AS ingested_at, CAST(sum(copies) AS BIGINT) AS copies
FROM numbered GROUP BY id, user_id, own
