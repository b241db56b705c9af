WITH tagged AS (
    SELECT CAST(id AS DOUBLE) AS id, user_id, CAST(date AS TIMESTAMP) AS date,
           CAST(amount AS DECIMAL(18,2)) AS amount, 1 AS is_main
    FROM transactions WHERE id IS NOT NULL
    UNION ALL
    SELECT CAST(id AS DOUBLE), user_id,
           CASE WHEN date IS NULL OR trim(date) = '' THEN NULL
                WHEN regexp_matches(trim(date), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                    THEN timezone('UTC', CAST(trim(date) AS TIMESTAMPTZ))
                ELSE CAST(trim(date) AS TIMESTAMP) END,
           TRY_CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2)), 0
    FROM transactions_legacy WHERE id IS NOT NULL
),
per_id AS (
    SELECT id, sum(is_main) AS main_rows, sum(1 - is_main) AS legacy_rows,
           max(CASE WHEN user_id IS NULL OR date IS NULL OR amount IS NULL THEN 1 ELSE 0 END) AS nulls,
           count(DISTINCT (user_id, date, amount)) AS variants
    FROM tagged GROUP BY id
)
SELECT CAST(id AS BIGINT) AS id, CAST(main_rows AS BIGINT) AS main_rows, CAST(legacy_rows AS BIGINT) AS legacy_rows,
       (nulls = 0 AND variants = 1) AS same_content
FROM per_id WHERE main_rows > 0 AND legacy_rows > 0
