txn_union AS (
    SELECT CAST(id AS DOUBLE) AS id, user_id, CAST(date AS TIMESTAMP) AS date,
           CAST(amount AS DECIMAL(18,2)) AS amount, description, category,
           CAST(ingested_at AS TIMESTAMP) AS ingested_at
    FROM transactions
    UNION ALL
    SELECT CAST(id AS DOUBLE) AS id, user_id,
           CASE WHEN date IS NULL OR trim(date) = '' THEN NULL
                WHEN regexp_matches(trim(date), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                    THEN timezone('UTC', CAST(trim(date) AS TIMESTAMPTZ))
                ELSE CAST(trim(date) AS TIMESTAMP) END AS date,
           TRY_CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2)) AS amount,
           CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS category,
           CAST(NULL AS TIMESTAMP) AS ingested_at
    FROM transactions_legacy
)
