-- End-of-day all-history balance on each transaction (same as running_balance).
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
s AS (
    SELECT *,
           CASE WHEN txn_type = 'deposit' THEN txn_amount
                WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount
                ELSE 0 END AS signed
    FROM t
)
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount,
       CAST(month(txn_date) AS INTEGER) AS month_id,
       monthname(txn_date) AS month_name,
       CAST(year(txn_date) AS INTEGER) AS year,
       CAST(day(txn_date) AS INTEGER) AS day,
       CAST(sum(signed) OVER (PARTITION BY customer_id ORDER BY txn_date ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM s
