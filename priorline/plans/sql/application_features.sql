WITH {{anchors}}, {{features}}
SELECT a.user_id, p.pre_app_count, p.days_since_first_pre_app, p.days_since_last_pre_app
FROM anchors a LEFT JOIN app_agg p ON a.user_id = p.user_id
