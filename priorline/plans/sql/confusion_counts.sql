WITH {{anchors}}, {{scored}},
p AS (SELECT label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scored)
SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) AS n
FROM p
