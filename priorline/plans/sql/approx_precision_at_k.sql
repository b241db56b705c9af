WITH {{anchors}}, {{scored}},
base AS (SELECT 0 AS grp, user_id, score, label FROM scored),
{{pak}},
all_k AS (SELECT CAST(k AS INTEGER) AS k_percent FROM range(10, 95, 5) t(k))
SELECT a.k_percent, coalesce(p.rows_counted, 0) AS rows_counted, p.precision
FROM all_k a LEFT JOIN pak p ON p.k_percent = a.k_percent
