outcomes AS (
    SELECT advance_id, bool_or(repaid_full_30d) AS repaid_full_30d
    FROM advance_labels WHERE advance_id IS NOT NULL GROUP BY advance_id
),
labelled AS (
    SELECT o.advance_id, a.user_id, a.underwritten_at, a.disbursed_at, o.repaid_full_30d
    FROM outcomes o JOIN advances a ON a.request_id = o.advance_id
    WHERE a.user_id IS NOT NULL AND a.underwritten_at IS NOT NULL
),
anchors AS (
    SELECT user_id, advance_id, underwritten_at,
           CAST(CASE WHEN repaid_full_30d THEN 1 ELSE 0 END AS INTEGER) AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY underwritten_at, advance_id) AS rn
          FROM labelled)
    WHERE rn = 1
)
