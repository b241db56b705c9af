WITH {{anchors}}, {{scored}},
base AS (SELECT 0 AS grp, score, label FROM scored),
{{ap}}
SELECT coalesce((SELECT n_rows FROM ap), 0) AS n_rows, coalesce((SELECT n_positive FROM ap), 0) AS n_positive,
       coalesce((SELECT average_precision FROM ap), 0.0) AS average_precision
