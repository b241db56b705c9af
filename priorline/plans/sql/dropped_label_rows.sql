WITH ids AS (SELECT DISTINCT advance_id FROM advance_labels WHERE advance_id IS NOT NULL)
SELECT i.advance_id,
       CASE WHEN a.request_id IS NULL THEN 'no_advance'
            WHEN a.user_id IS NULL THEN 'no_user'
            ELSE 'no_cutoff' END AS reason
FROM ids i LEFT JOIN advances a ON a.request_id = i.advance_id
WHERE a.request_id IS NULL OR a.user_id IS NULL OR a.underwritten_at IS NULL
