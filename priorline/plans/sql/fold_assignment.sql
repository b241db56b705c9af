WITH {{anchors}}, {{split}}
SELECT user_id, label,
       CAST((row_number() OVER (ORDER BY md5('fold:42:' || CAST(user_id AS VARCHAR)), user_id) - 1) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'
