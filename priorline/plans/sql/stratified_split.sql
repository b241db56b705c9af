WITH {{anchors}}, {{split}}
SELECT user_id, label, split FROM split
