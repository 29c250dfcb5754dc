-- Net flow per dated customer-month, unknown types as debits.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
s AS (
    SELECT *,
           CASE WHEN txn_type = 'deposit' THEN txn_amount
                ELSE -txn_amount END AS signed
    FROM t
)
SELECT customer_id, last_day(txn_date) AS month_end, CAST(sum(signed) AS BIGINT) AS net_flow
FROM s
WHERE txn_date IS NOT NULL
GROUP BY customer_id, last_day(txn_date)
