-- Distinct calendar months of the ledger.
SELECT DISTINCT CAST(month(txn_date) AS INTEGER) AS month_id,
       monthname(txn_date) AS month_name,
       CAST(year(txn_date) AS INTEGER) AS year
FROM customer_transactions
