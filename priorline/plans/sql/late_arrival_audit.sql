WITH {{anchors}},
prior AS (
    SELECT t.user_id, t.date, t.ingested_at, a.underwritten_at AS c
    FROM transactions t JOIN anchors a ON t.user_id = a.user_id
    WHERE t.date < a.underwritten_at
)
SELECT count(*) AS prior_rows,
       count(*) FILTER (WHERE ingested_at >= c) AS late_rows,
       count(DISTINCT user_id) FILTER (WHERE ingested_at >= c) AS late_users,
       CAST(max(CASE WHEN ingested_at >= c
                     THEN floor((epoch_us(ingested_at) - epoch_us(date)) / 86400000000.0) END) AS BIGINT) AS max_lag_days
FROM prior
