WITH {{anchors}}, {{scored}},
p AS (SELECT label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scored),
c AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) AS n
    FROM p
),
cls AS (
    SELECT '0' AS row_label, tn AS correct, tn + fn AS predicted, tn + fp AS support, n FROM c
    UNION ALL
    SELECT '1', tp, tp + fp, tp + fn, n FROM c
),
pr AS (
    SELECT row_label, support, n,
           CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall
    FROM cls WHERE support > 0 OR predicted > 0
),
f AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score
    FROM pr
)
SELECT row_label, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END, n FROM c
UNION ALL
SELECT 'macro avg', coalesce(avg(precision), 0), coalesce(avg(recall), 0), coalesce(avg(f1_score), 0),
       (SELECT n FROM c) FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN (SELECT n FROM c) > 0 THEN coalesce(sum(precision * support), 0) / (SELECT n FROM c) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM c) > 0 THEN coalesce(sum(recall * support), 0) / (SELECT n FROM c) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM c) > 0 THEN coalesce(sum(f1_score * support), 0) / (SELECT n FROM c) ELSE 0.0 END,
       (SELECT n FROM c) FROM f
