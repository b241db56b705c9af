WITH {{anchors}}, {{features}}
SELECT CAST(date_trunc('month', a.underwritten_at) AS DATE) AS month,
       count(*) AS anchors,
       count(*) - count(days_since_last_balance) AS no_snapshot,
       min(days_since_last_balance) AS min_days,
       quantile_disc(days_since_last_balance, 0.25) AS p25_days,
       quantile_disc(days_since_last_balance, 0.5) AS median_days,
       quantile_disc(days_since_last_balance, 0.75) AS p75_days,
       quantile_disc(days_since_last_balance, 0.9) AS p90_days,
       max(days_since_last_balance) AS max_days,
       avg(days_since_last_balance) AS mean_days
FROM anchors a LEFT JOIN bal_agg b ON a.user_id = b.user_id
GROUP BY 1
