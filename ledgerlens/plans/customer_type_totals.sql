-- Rows with a type and unsigned total per customer and type.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
)
SELECT customer_id, txn_type,
       CAST(count(txn_type) AS BIGINT) AS txn_count,
       CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM t
GROUP BY customer_id, txn_type
