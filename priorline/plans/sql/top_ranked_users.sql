WITH {{anchors}}, {{scored}},
ranked AS (SELECT user_id, score, label, row_number() OVER (ORDER BY score DESC, user_id ASC) AS rank,
                  count(*) OVER () AS n FROM scored)
SELECT user_id, score, label, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= floor(CAST(n AS DOUBLE) * (CAST(10 AS DOUBLE) / CAST(100 AS DOUBLE)))
