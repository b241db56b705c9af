per_score AS (SELECT grp, score, count(*) AS n_s, sum(label) AS p_s FROM base GROUP BY grp, score),
cum AS (
    SELECT *, sum(n_s) OVER (PARTITION BY grp ORDER BY score DESC) AS n_cum,
              sum(p_s) OVER (PARTITION BY grp ORDER BY score DESC) AS p_cum
    FROM per_score
),
ap AS (
    SELECT grp, CAST(sum(n_s) AS BIGINT) AS n_rows, CAST(sum(p_s) AS BIGINT) AS n_positive,
           CASE WHEN sum(p_s) = 0 THEN 0.0 ELSE sum(p_s * p_cum / n_cum) / sum(p_s) END AS average_precision
    FROM cum GROUP BY grp
)
