WITH {{anchors}}, {{scored}},
base AS (SELECT lower(trim(model_version)) AS grp, score, label FROM scored),
{{ap}}
SELECT grp AS model_version, n_rows, n_positive, average_precision FROM ap
