WITH {{transactions}},
src AS (
    SELECT 'applications' AS source, user_id FROM applications
    UNION ALL SELECT 'balances', user_id FROM balances
    UNION ALL SELECT 'transactions', user_id FROM txn_union
),
totals AS (SELECT source, count(*) AS total FROM src GROUP BY source),
per_user AS (SELECT source, user_id, count(*) AS rows FROM src WHERE user_id IS NOT NULL GROUP BY source, user_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY rows DESC, user_id ASC) AS rn FROM per_user
)
SELECT r.source, r.user_id, CAST(r.rows AS BIGINT) AS rows, CAST(r.rows AS DOUBLE) / t.total AS share
FROM ranked r JOIN totals t ON r.source = t.source
WHERE rn <= 10
