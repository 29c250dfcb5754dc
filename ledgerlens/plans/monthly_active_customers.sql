-- Customers per month number with 2+ deposits and a purchase or withdrawal.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
c AS (
    SELECT customer_id, month(txn_date) AS month_id, monthname(txn_date) AS month_name,
           CAST(count(*) FILTER (WHERE txn_type = 'deposit') AS BIGINT) AS deposit_count,
       CAST(count(*) FILTER (WHERE txn_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(count(*) FILTER (WHERE txn_type = 'withdrawal') AS BIGINT) AS withdrawal_count
    FROM t
    GROUP BY customer_id, month(txn_date), monthname(txn_date)
)
SELECT CAST(month_id AS INTEGER) AS month_id, month_name,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM c
WHERE deposit_count >= 2 AND purchase_count + withdrawal_count >= 1
GROUP BY month_id, month_name
