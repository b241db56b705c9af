WITH {{anchors}}, {{transactions}}, {{features}}
SELECT user_id, id, date, amount, inflow, outflow, days_before FROM prior_txn
