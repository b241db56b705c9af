WITH {{anchors}}
SELECT advance_id, user_id, underwritten_at, disbursed_at, repaid_full_30d FROM labelled
