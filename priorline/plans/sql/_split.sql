base AS (SELECT user_id, label FROM anchors),
classes AS (
    SELECT label, count(*) AS n_c, sum(count(*)) OVER () AS n FROM base GROUP BY label
),
quota_base AS (
    SELECT label, n_c, n, CAST((n + 4) // 5 AS BIGINT) AS t FROM classes
),
quota_rem AS (
    SELECT *, (t * n_c) // n AS q0, (t * n_c) % n AS rem FROM quota_base
),
quota AS (
    SELECT label, q0 + CASE WHEN row_number() OVER (ORDER BY rem DESC, n_c DESC, label ASC)
                             <= max(t) OVER () - sum(q0) OVER () THEN 1 ELSE 0 END AS test_quota
    FROM quota_rem
),
split AS (
    SELECT b.user_id, b.label,
           CASE WHEN row_number() OVER (PARTITION BY b.label ORDER BY md5('42:' || CAST(b.user_id AS VARCHAR)), b.user_id)
                     <= q.test_quota THEN 'test' ELSE 'train' END AS split
    FROM base b JOIN quota q ON b.label = q.label
)
