WITH {{anchors}}, {{transactions}}, {{features}}
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_app_count' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_app_count AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_app_count IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'days_since_first_pre_app' AS feature, count(*) AS anchors,
       avg(CAST(f.days_since_first_pre_app AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.days_since_first_pre_app IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'days_since_last_pre_app' AS feature, count(*) AS anchors,
       avg(CAST(f.days_since_last_pre_app AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.days_since_last_pre_app IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'last_available_balance' AS feature, count(*) AS anchors,
       avg(CAST(f.last_available_balance AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.last_available_balance IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'last_current_balance' AS feature, count(*) AS anchors,
       avg(CAST(f.last_current_balance AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.last_current_balance IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'days_since_last_balance' AS feature, count(*) AS anchors,
       avg(CAST(f.days_since_last_balance AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.days_since_last_balance IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_count' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_count AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_count IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_net_sum' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_net_sum AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_net_sum IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_inflow_sum' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_inflow_sum AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_inflow_sum IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_outflow_sum' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_outflow_sum AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_outflow_sum IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_user_history_days' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_user_history_days AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_user_history_days IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_days_since_last' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_days_since_last AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_days_since_last IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'balance_ratio' AS feature, count(*) AS anchors,
       avg(CAST(f.balance_ratio AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.balance_ratio IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_inflow_ratio_sum' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_inflow_ratio_sum AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_inflow_ratio_sum IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_avg_txns_per_day' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_avg_txns_per_day AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_avg_txns_per_day IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', f.underwritten_at) AS DATE) AS month, 'pre_txn_avg_net_flow_per_day' AS feature, count(*) AS anchors,
       avg(CAST(f.pre_txn_avg_net_flow_per_day AS DOUBLE)) AS mean_value, count(*) FILTER (WHERE u.pre_txn_avg_net_flow_per_day IS NULL) AS missing_before_fill
FROM unfilled u JOIN filled f ON u.user_id = f.user_id GROUP BY 1
