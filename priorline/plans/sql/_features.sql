prior_apps AS (
    SELECT p.user_id, p.application_id, p.created_at,
           CAST(floor((epoch_us(a.underwritten_at) - epoch_us(p.created_at)) / 86400000000.0) AS BIGINT) AS days_before
    FROM applications p JOIN anchors a ON p.user_id = a.user_id
    WHERE p.created_at < a.underwritten_at
),
app_agg AS (
    SELECT user_id, count(*) AS pre_app_count, max(days_before) AS days_since_first_pre_app,
           min(days_before) AS days_since_last_pre_app
    FROM prior_apps GROUP BY user_id
),
prior_bal AS (
    SELECT b.user_id, b.updated_at,
           CASE WHEN isnan(b.available_balance) THEN NULL ELSE b.available_balance END AS available_balance,
           CASE WHEN isnan(b.current_balance) THEN NULL ELSE b.current_balance END AS current_balance,
           CAST(floor((epoch_us(a.underwritten_at) - epoch_us(b.updated_at)) / 86400000000.0) AS BIGINT) AS days_before
    FROM balances b JOIN anchors a ON b.user_id = a.user_id
    WHERE b.updated_at < a.underwritten_at
),
bal_agg AS (
    SELECT user_id, available_balance AS last_available_balance, current_balance AS last_current_balance,
           days_before AS days_since_last_balance
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
                 current_balance DESC NULLS LAST, available_balance DESC NULLS LAST) AS rn FROM prior_bal)
    WHERE rn = 1
),
prior_txn AS (
    SELECT t.user_id, t.id, t.date, t.amount,
           CAST(CASE WHEN t.amount < 0 THEN -t.amount ELSE 0 END AS DECIMAL(18,2)) AS inflow,
           CAST(CASE WHEN t.amount > 0 THEN t.amount ELSE 0 END AS DECIMAL(18,2)) AS outflow,
           CAST(floor((epoch_us(a.underwritten_at) - epoch_us(t.date)) / 86400000000.0) AS BIGINT) AS days_before
    FROM txn_union t JOIN anchors a ON t.user_id = a.user_id
    WHERE t.date < a.underwritten_at
),
cash_agg AS (
    SELECT user_id, count(id) AS pre_txn_count,
           CAST(coalesce(sum(amount), 0) AS DOUBLE) AS pre_txn_net_sum,
           CAST(sum(inflow) AS DOUBLE) AS pre_txn_inflow_sum,
           CAST(sum(outflow) AS DOUBLE) AS pre_txn_outflow_sum,
           max(days_before) AS pre_txn_user_history_days,
           min(days_before) AS pre_txn_days_since_last
    FROM prior_txn GROUP BY user_id
),
joined AS (
    SELECT a.user_id, a.advance_id, a.underwritten_at, a.label,
           p.pre_app_count, p.days_since_first_pre_app, p.days_since_last_pre_app,
           b.last_available_balance, b.last_current_balance, b.days_since_last_balance,
           c.pre_txn_count, c.pre_txn_net_sum, c.pre_txn_inflow_sum, c.pre_txn_outflow_sum,
           c.pre_txn_user_history_days, c.pre_txn_days_since_last
    FROM anchors a
    LEFT JOIN app_agg p ON a.user_id = p.user_id
    LEFT JOIN bal_agg b ON a.user_id = b.user_id
    LEFT JOIN cash_agg c ON a.user_id = c.user_id
),
unfilled AS (
    SELECT *,
           CASE WHEN last_current_balance + 1e-6 = 0 THEN NULL
                ELSE last_available_balance / (last_current_balance + 1e-6) END AS balance_ratio,
           CASE WHEN pre_txn_inflow_sum + pre_txn_outflow_sum + 1e-6 = 0 THEN NULL
                ELSE pre_txn_inflow_sum / (pre_txn_inflow_sum + pre_txn_outflow_sum + 1e-6) END AS pre_txn_inflow_ratio_sum,
           CASE WHEN pre_txn_user_history_days + 1e-6 = 0 THEN NULL
                ELSE pre_txn_count / (pre_txn_user_history_days + 1e-6) END AS pre_txn_avg_txns_per_day,
           CASE WHEN pre_txn_user_history_days + 1e-6 = 0 THEN NULL
                ELSE pre_txn_net_sum / (pre_txn_user_history_days + 1e-6) END AS pre_txn_avg_net_flow_per_day
    FROM joined
),
filled AS (
    SELECT user_id, advance_id, underwritten_at, label,
           coalesce(pre_app_count, 0) AS pre_app_count,
           coalesce(days_since_first_pre_app, 0) AS days_since_first_pre_app,
           coalesce(days_since_last_pre_app, 0) AS days_since_last_pre_app,
           coalesce(last_available_balance, 0) AS last_available_balance,
           coalesce(last_current_balance, 0) AS last_current_balance,
           coalesce(days_since_last_balance, 0) AS days_since_last_balance,
           coalesce(pre_txn_count, 0) AS pre_txn_count,
           coalesce(pre_txn_net_sum, 0) AS pre_txn_net_sum,
           coalesce(pre_txn_inflow_sum, 0) AS pre_txn_inflow_sum,
           coalesce(pre_txn_outflow_sum, 0) AS pre_txn_outflow_sum,
           coalesce(pre_txn_user_history_days, 0) AS pre_txn_user_history_days,
           coalesce(pre_txn_days_since_last, 0) AS pre_txn_days_since_last,
           coalesce(balance_ratio, 0) AS balance_ratio,
           coalesce(pre_txn_inflow_ratio_sum, 0) AS pre_txn_inflow_ratio_sum,
           coalesce(pre_txn_avg_txns_per_day, 0) AS pre_txn_avg_txns_per_day,
           coalesce(pre_txn_avg_net_flow_per_day, 0) AS pre_txn_avg_net_flow_per_day
    FROM unfilled
)
