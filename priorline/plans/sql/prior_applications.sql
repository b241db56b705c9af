WITH {{anchors}}, {{features}}
SELECT user_id, application_id, created_at, days_before FROM prior_apps
