-- Final balance and floored capacity per ledger customer.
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
SELECT customer_id,
       CAST(coalesce(sum(signed), 0) AS BIGINT) AS balance,
       CAST(greatest(coalesce(sum(signed), 0), 0) AS BIGINT) AS capacity
FROM s
GROUP BY customer_id
