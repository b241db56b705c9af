WITH {{anchors}}, {{split}}
SELECT split, label, count(*) AS rows FROM split GROUP BY split, label
