WITH outcomes AS (
    SELECT advance_id, bool_or(repaid_full_30d) AS repaid_full_30d FROM advance_labels GROUP BY advance_id
)
SELECT CAST(date_trunc('month', a.underwritten_at) AS DATE) AS month,
       count(*) AS advances,
       count(o.advance_id) AS labelled,
       CAST(count(o.advance_id) AS DOUBLE) / count(*) AS labelled_share,
       count(*) FILTER (WHERE o.repaid_full_30d) AS repaid
FROM advances a LEFT JOIN outcomes o ON o.advance_id = a.request_id
WHERE a.underwritten_at IS NOT NULL
GROUP BY 1
