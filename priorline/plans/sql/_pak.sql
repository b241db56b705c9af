ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY score DESC, user_id ASC) AS rk,
           count(*) OVER (PARTITION BY grp) AS n
    FROM base
),
sizes AS (SELECT grp, count(*) AS n FROM base GROUP BY grp),
ks AS (SELECT CAST(k AS INTEGER) AS k_percent FROM range(10, 95, 5) t(k)),
grid AS (
    SELECT s.grp, ks.k_percent, CAST(floor(CAST(s.n AS DOUBLE) * (CAST(ks.k_percent AS DOUBLE) / CAST(100 AS DOUBLE))) AS BIGINT) AS rows_counted
    FROM sizes s, ks
),
pak AS (
    SELECT g.grp, g.k_percent, g.rows_counted,
           CASE WHEN g.rows_counted > 0 THEN
               (SELECT CAST(sum(r.label) AS DOUBLE) FROM ranked r WHERE r.grp = g.grp AND r.rk <= g.rows_counted)
               / g.rows_counted END AS precision
    FROM grid g
)
