WITH {{anchors}}, {{transactions}}, {{features}}
SELECT a.user_id, c.pre_txn_count, c.pre_txn_net_sum, c.pre_txn_inflow_sum, c.pre_txn_outflow_sum,
       c.pre_txn_user_history_days, c.pre_txn_days_since_last
FROM anchors a LEFT JOIN cash_agg c ON a.user_id = c.user_id
