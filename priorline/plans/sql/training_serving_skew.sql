WITH {{anchors}}, {{transactions}},
known AS (
    SELECT t.user_id, count(t.id) AS cnt, CAST(coalesce(sum(t.amount), 0) AS DOUBLE) AS net,
           CAST(sum(CASE WHEN t.amount < 0 THEN -t.amount ELSE 0 END) AS DOUBLE) AS money_in,
           CAST(sum(CASE WHEN t.amount > 0 THEN t.amount ELSE 0 END) AS DOUBLE) AS money_out,
           max(floor((epoch_us(a.underwritten_at) - epoch_us(t.date)) / 86400000000.0)) AS oldest,
           min(floor((epoch_us(a.underwritten_at) - epoch_us(t.date)) / 86400000000.0)) AS newest
    FROM txn_union t JOIN anchors a ON t.user_id = a.user_id
    WHERE t.date < a.underwritten_at
    GROUP BY t.user_id
),
arrived AS (
    SELECT t.user_id, count(t.id) AS cnt, CAST(coalesce(sum(t.amount), 0) AS DOUBLE) AS net,
           CAST(sum(CASE WHEN t.amount < 0 THEN -t.amount ELSE 0 END) AS DOUBLE) AS money_in,
           CAST(sum(CASE WHEN t.amount > 0 THEN t.amount ELSE 0 END) AS DOUBLE) AS money_out,
           max(floor((epoch_us(a.underwritten_at) - epoch_us(t.date)) / 86400000000.0)) AS oldest,
           min(floor((epoch_us(a.underwritten_at) - epoch_us(t.date)) / 86400000000.0)) AS newest
    FROM txn_union t JOIN anchors a ON t.user_id = a.user_id
    WHERE t.date < a.underwritten_at
      AND (t.ingested_at IS NULL OR t.ingested_at < a.underwritten_at)
    GROUP BY t.user_id
),
training AS (
    SELECT a.user_id, v.feature, v.value
    FROM anchors a LEFT JOIN known USING (user_id), LATERAL (VALUES
           ('pre_txn_count', CAST(coalesce(cnt, 0) AS DOUBLE)),
           ('pre_txn_net_sum', CAST(coalesce(net, 0) AS DOUBLE)),
           ('pre_txn_inflow_sum', CAST(coalesce(money_in, 0) AS DOUBLE)),
           ('pre_txn_outflow_sum', CAST(coalesce(money_out, 0) AS DOUBLE)),
           ('pre_txn_user_history_days', CAST(coalesce(oldest, 0) AS DOUBLE)),
           ('pre_txn_days_since_last', CAST(coalesce(newest, 0) AS DOUBLE)),
           ('pre_txn_inflow_ratio_sum', CAST(coalesce(money_in / (money_in + money_out + 1e-6), 0) AS DOUBLE)),
           ('pre_txn_avg_txns_per_day', CAST(coalesce(cnt / (oldest + 1e-6), 0) AS DOUBLE)),
           ('pre_txn_avg_net_flow_per_day', CAST(coalesce(net / (oldest + 1e-6), 0) AS DOUBLE))) AS v(feature, value)
),
live AS (
    SELECT a.user_id, v.feature, v.value
    FROM anchors a LEFT JOIN arrived USING (user_id), LATERAL (VALUES
           ('pre_txn_count', CAST(coalesce(cnt, 0) AS DOUBLE)),
           ('pre_txn_net_sum', CAST(coalesce(net, 0) AS DOUBLE)),
           ('pre_txn_inflow_sum', CAST(coalesce(money_in, 0) AS DOUBLE)),
           ('pre_txn_outflow_sum', CAST(coalesce(money_out, 0) AS DOUBLE)),
           ('pre_txn_user_history_days', CAST(coalesce(oldest, 0) AS DOUBLE)),
           ('pre_txn_days_since_last', CAST(coalesce(newest, 0) AS DOUBLE)),
           ('pre_txn_inflow_ratio_sum', CAST(coalesce(money_in / (money_in + money_out + 1e-6), 0) AS DOUBLE)),
           ('pre_txn_avg_txns_per_day', CAST(coalesce(cnt / (oldest + 1e-6), 0) AS DOUBLE)),
           ('pre_txn_avg_net_flow_per_day', CAST(coalesce(net / (oldest + 1e-6), 0) AS DOUBLE))) AS v(feature, value)
)
SELECT feature, count(*) AS anchors, count(*) FILTER (WHERE t.value <> l.value) AS changed,
       avg(t.value) AS mean_training, avg(l.value) AS mean_live, max(abs(t.value - l.value)) AS max_abs_change
FROM training t JOIN live l USING (user_id, feature) GROUP BY feature
