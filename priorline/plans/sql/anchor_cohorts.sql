WITH {{anchors}}, {{transactions}}, {{features}}
SELECT CAST(date_trunc('month', a.underwritten_at) AS DATE) AS month,
       count(*) AS anchors,
       count(*) FILTER (WHERE a.label = 1) AS repaid,
       CAST(count(*) FILTER (WHERE a.label = 1) AS DOUBLE) / count(*) AS repaid_rate,
       count(*) FILTER (WHERE a.user_id NOT IN (SELECT user_id FROM prior_txn)) AS no_history
FROM anchors a GROUP BY 1
