WITH {{anchors}}, {{transactions}},
ev AS (
    SELECT 'applications' AS source, p.created_at AS t, a.underwritten_at AS c
    FROM applications p JOIN anchors a ON p.user_id = a.user_id
    UNION ALL
    SELECT 'balances', b.updated_at, a.underwritten_at FROM balances b JOIN anchors a ON b.user_id = a.user_id
    UNION ALL
    SELECT 'transactions', t.date, a.underwritten_at FROM txn_union t JOIN anchors a ON t.user_id = a.user_id
)
SELECT source, count(*) AS joined_rows,
       count(*) FILTER (WHERE t < c) AS prior_rows,
       count(*) FILTER (WHERE t >= c) AS at_or_after_rows,
       count(*) FILTER (WHERE t IS NULL) AS null_time_rows
FROM ev GROUP BY source
