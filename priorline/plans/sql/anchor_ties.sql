WITH {{anchors}},
per_instant AS (
    SELECT user_id, underwritten_at, count(*) AS tied_advances, min(advance_id) AS chosen_advance_id
    FROM labelled GROUP BY user_id, underwritten_at
)
SELECT p.user_id, p.underwritten_at, CAST(p.tied_advances AS BIGINT) AS tied_advances, p.chosen_advance_id
FROM per_instant p JOIN anchors a ON a.user_id = p.user_id AND a.underwritten_at = p.underwritten_at
WHERE p.tied_advances >= 2
