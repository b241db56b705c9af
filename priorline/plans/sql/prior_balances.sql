WITH {{anchors}}, {{features}}
SELECT user_id, updated_at, available_balance, current_balance, days_before FROM prior_bal
