-- Distinct days of the month, largest first, NULL last.
SELECT DISTINCT CAST(day(txn_date) AS INTEGER) AS day
FROM customer_transactions
ORDER BY day DESC NULLS LAST
