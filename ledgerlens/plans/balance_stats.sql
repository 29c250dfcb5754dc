-- Min, max and transaction-weighted mean of the running balance per customer.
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
),
b AS (
    SELECT *, sum(signed) OVER (PARTITION BY customer_id ORDER BY txn_date ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM s
)
SELECT customer_id,
       CAST(min(balance) AS BIGINT) AS min_balance,
       CAST(max(balance) AS BIGINT) AS max_balance,
       CAST(sum(balance) AS DOUBLE) / nullif(count(balance), 0) AS avg_balance
FROM b
GROUP BY customer_id
