-- Type counters per customer and type.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
)
SELECT customer_id, txn_type,
       CAST(count(*) FILTER (WHERE txn_type = 'deposit') AS BIGINT) AS deposit_count,
       CAST(count(*) FILTER (WHERE txn_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(count(*) FILTER (WHERE txn_type = 'withdrawal') AS BIGINT) AS withdrawal_count
FROM t
GROUP BY customer_id, txn_type
