WITH {{anchors}}, {{scored}},
base AS (SELECT CAST(date_trunc('month', underwritten_at) AS DATE) AS grp, user_id, score, label FROM scored),
{{pak}}
SELECT grp AS month, k_percent, rows_counted, precision FROM pak
