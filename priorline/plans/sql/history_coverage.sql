WITH {{anchors}}, {{transactions}}, {{features}}
SELECT 'applications' AS source, CAST(count(*) AS BIGINT) AS prior_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS prior_users FROM prior_apps
UNION ALL
SELECT 'balances', count(*), count(DISTINCT user_id) FROM prior_bal
UNION ALL
SELECT 'transactions', count(*), count(DISTINCT user_id) FROM prior_txn
