WITH kept AS (
    SELECT request_id, amount AS amount_text, regexp_replace(amount, '[^0-9.]', '', 'g') AS k FROM advances
)
SELECT request_id, amount_text,
       CASE WHEN k IS NOT NULL AND regexp_matches(k, '^[0-9]*\.?[0-9]*$') AND regexp_matches(k, '[0-9]')
                 AND length(ltrim(split_part(k, '.', 1), '0')) <= 16
                 AND length(rtrim(split_part(k, '.', 2), '0')) <= 2
            THEN CAST(k AS DECIMAL(18,2)) END AS amount
FROM kept
