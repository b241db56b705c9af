WITH {{anchors}}, {{transactions}}, {{features}}
SELECT 'pre_app_count' AS feature, count(*) FILTER (WHERE u.pre_app_count IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_app_count = 0) AS zeros, CAST(min(f.pre_app_count) AS DOUBLE) AS min_value,
       CAST(max(f.pre_app_count) AS DOUBLE) AS max_value, avg(CAST(f.pre_app_count AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'days_since_first_pre_app' AS feature, count(*) FILTER (WHERE u.days_since_first_pre_app IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.days_since_first_pre_app = 0) AS zeros, CAST(min(f.days_since_first_pre_app) AS DOUBLE) AS min_value,
       CAST(max(f.days_since_first_pre_app) AS DOUBLE) AS max_value, avg(CAST(f.days_since_first_pre_app AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'days_since_last_pre_app' AS feature, count(*) FILTER (WHERE u.days_since_last_pre_app IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.days_since_last_pre_app = 0) AS zeros, CAST(min(f.days_since_last_pre_app) AS DOUBLE) AS min_value,
       CAST(max(f.days_since_last_pre_app) AS DOUBLE) AS max_value, avg(CAST(f.days_since_last_pre_app AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'last_available_balance' AS feature, count(*) FILTER (WHERE u.last_available_balance IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.last_available_balance = 0) AS zeros, CAST(min(f.last_available_balance) AS DOUBLE) AS min_value,
       CAST(max(f.last_available_balance) AS DOUBLE) AS max_value, avg(CAST(f.last_available_balance AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'last_current_balance' AS feature, count(*) FILTER (WHERE u.last_current_balance IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.last_current_balance = 0) AS zeros, CAST(min(f.last_current_balance) AS DOUBLE) AS min_value,
       CAST(max(f.last_current_balance) AS DOUBLE) AS max_value, avg(CAST(f.last_current_balance AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'days_since_last_balance' AS feature, count(*) FILTER (WHERE u.days_since_last_balance IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.days_since_last_balance = 0) AS zeros, CAST(min(f.days_since_last_balance) AS DOUBLE) AS min_value,
       CAST(max(f.days_since_last_balance) AS DOUBLE) AS max_value, avg(CAST(f.days_since_last_balance AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_count' AS feature, count(*) FILTER (WHERE u.pre_txn_count IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_count = 0) AS zeros, CAST(min(f.pre_txn_count) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_count) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_count AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_net_sum' AS feature, count(*) FILTER (WHERE u.pre_txn_net_sum IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_net_sum = 0) AS zeros, CAST(min(f.pre_txn_net_sum) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_net_sum) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_net_sum AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_inflow_sum' AS feature, count(*) FILTER (WHERE u.pre_txn_inflow_sum IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_inflow_sum = 0) AS zeros, CAST(min(f.pre_txn_inflow_sum) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_inflow_sum) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_inflow_sum AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_outflow_sum' AS feature, count(*) FILTER (WHERE u.pre_txn_outflow_sum IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_outflow_sum = 0) AS zeros, CAST(min(f.pre_txn_outflow_sum) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_outflow_sum) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_outflow_sum AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_user_history_days' AS feature, count(*) FILTER (WHERE u.pre_txn_user_history_days IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_user_history_days = 0) AS zeros, CAST(min(f.pre_txn_user_history_days) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_user_history_days) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_user_history_days AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_days_since_last' AS feature, count(*) FILTER (WHERE u.pre_txn_days_since_last IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_days_since_last = 0) AS zeros, CAST(min(f.pre_txn_days_since_last) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_days_since_last) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_days_since_last AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'balance_ratio' AS feature, count(*) FILTER (WHERE u.balance_ratio IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.balance_ratio = 0) AS zeros, CAST(min(f.balance_ratio) AS DOUBLE) AS min_value,
       CAST(max(f.balance_ratio) AS DOUBLE) AS max_value, avg(CAST(f.balance_ratio AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_inflow_ratio_sum' AS feature, count(*) FILTER (WHERE u.pre_txn_inflow_ratio_sum IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_inflow_ratio_sum = 0) AS zeros, CAST(min(f.pre_txn_inflow_ratio_sum) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_inflow_ratio_sum) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_inflow_ratio_sum AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_avg_txns_per_day' AS feature, count(*) FILTER (WHERE u.pre_txn_avg_txns_per_day IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_avg_txns_per_day = 0) AS zeros, CAST(min(f.pre_txn_avg_txns_per_day) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_avg_txns_per_day) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_avg_txns_per_day AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
UNION ALL
SELECT 'pre_txn_avg_net_flow_per_day' AS feature, count(*) FILTER (WHERE u.pre_txn_avg_net_flow_per_day IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE f.pre_txn_avg_net_flow_per_day = 0) AS zeros, CAST(min(f.pre_txn_avg_net_flow_per_day) AS DOUBLE) AS min_value,
       CAST(max(f.pre_txn_avg_net_flow_per_day) AS DOUBLE) AS max_value, avg(CAST(f.pre_txn_avg_net_flow_per_day AS DOUBLE)) AS mean_value
FROM unfilled u JOIN filled f ON u.user_id = f.user_id
