WITH labels AS (
    SELECT advance_id, bool_or(repaid_full_30d) AS repaid, min(labelled_at) AS labelled_at
    FROM advance_labels GROUP BY advance_id
),
taken AS (
    SELECT request_id, user_id AS borrower, underwritten_at
    FROM advances WHERE user_id IS NOT NULL AND underwritten_at IS NOT NULL
),
-- Each labelled advance stands for a user of its own, who has the borrower's history.
anchors AS (
    SELECT request_id AS user_id, request_id AS advance_id, borrower, underwritten_at, CAST(repaid AS INTEGER) AS label
    FROM taken JOIN labels ON request_id = advance_id
),
applications AS (
    SELECT a.user_id, p.application_id, p.created_at
    FROM main.applications p JOIN anchors a ON p.user_id = a.borrower
),
balances AS (
    SELECT a.user_id, b.updated_at, b.available_balance, b.current_balance
    FROM main.balances b JOIN anchors a ON b.user_id = a.borrower
),
transactions AS (
    SELECT a.user_id, t.id, t.date, t.amount, t.description, t.category, t.ingested_at
    FROM main.transactions t JOIN anchors a ON t.user_id = a.borrower
),
transactions_legacy AS (
    SELECT a.user_id, t.id, t.date, t.amount
    FROM main.transactions_legacy t JOIN anchors a ON t.user_id = a.borrower
),
{{transactions}},
{{features}},
record AS (
    SELECT a.advance_id, count(*) AS prior_advances,
           count(*) FILTER (WHERE l.labelled_at < a.underwritten_at AND l.repaid) AS prior_repaid,
           count(*) FILTER (WHERE l.labelled_at < a.underwritten_at AND NOT l.repaid) AS prior_unpaid,
           CAST(floor((epoch_us(any_value(a.underwritten_at)) - epoch_us(max(t.underwritten_at))) / 86400000000.0) AS BIGINT)
               AS days_since_last_advance
    FROM anchors a JOIN taken t ON t.borrower = a.borrower AND t.underwritten_at < a.underwritten_at
    LEFT JOIN labels l ON l.advance_id = t.request_id
    GROUP BY a.advance_id
)
SELECT f.advance_id, a.borrower AS user_id, f.underwritten_at, f.label, f.* EXCLUDE (user_id, advance_id, underwritten_at, label),
       coalesce(r.prior_advances, 0) AS prior_advances, coalesce(r.prior_repaid, 0) AS prior_repaid,
       coalesce(r.prior_unpaid, 0) AS prior_unpaid,
       coalesce(r.prior_advances - r.prior_repaid - r.prior_unpaid, 0) AS prior_open,
       coalesce(r.days_since_last_advance, 0) AS days_since_last_advance
FROM filled f JOIN anchors a ON a.advance_id = f.advance_id LEFT JOIN record r ON r.advance_id = f.advance_id
