WITH {{anchors}}, {{scored}},
ranked AS (
    SELECT score, label, row_number() OVER (ORDER BY score DESC, user_id ASC) AS r, count(*) OVER () AS n FROM scored
)
SELECT CAST((r - 1) * 10 // n + 1 AS INTEGER) AS decile, count(*) AS rows, avg(score) AS mean_score,
       avg(CAST(label AS DOUBLE)) AS repaid_rate
FROM ranked GROUP BY 1
