WITH {{anchors}}, {{transactions}}, {{features}}
SELECT user_id, balance_ratio, pre_txn_inflow_ratio_sum, pre_txn_avg_txns_per_day, pre_txn_avg_net_flow_per_day
FROM unfilled
