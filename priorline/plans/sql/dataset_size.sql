WITH {{anchors}}
SELECT count(*) AS anchor_users, CAST(16 AS INTEGER) AS feature_columns,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) END AS base_rate
FROM anchors
