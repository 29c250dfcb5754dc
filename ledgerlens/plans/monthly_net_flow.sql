-- Net flow per customer and calendar month, other types 0.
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
SELECT customer_id, monthname(txn_date) AS month_name, CAST(year(txn_date) AS INTEGER) AS year,
       CAST(sum(signed) AS BIGINT) AS net_flow
FROM s
GROUP BY customer_id, year(txn_date), monthname(txn_date)
