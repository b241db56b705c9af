WITH {{anchors}}, {{scored}}
SELECT user_id, advance_id, label, score, model_version FROM scored
