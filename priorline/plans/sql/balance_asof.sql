WITH {{anchors}}, {{features}}
SELECT a.user_id, b.last_available_balance, b.last_current_balance, b.days_since_last_balance
FROM anchors a LEFT JOIN bal_agg b ON a.user_id = b.user_id
