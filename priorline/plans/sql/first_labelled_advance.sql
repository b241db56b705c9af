WITH {{anchors}}
SELECT user_id, advance_id, underwritten_at, label FROM anchors
