-- Mean per-customer count and total of deposits over depositing customers.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
per AS (
    SELECT customer_id, count(*) AS n, sum(txn_amount) AS total
    FROM t
    WHERE txn_type = 'deposit'
    GROUP BY customer_id
)
SELECT 'deposit' AS txn_type,
       CAST(sum(n) AS DOUBLE) / count(n) AS avg_txn_count,
       CASE WHEN count(total) > 0 THEN CAST(sum(total) AS DOUBLE) / count(total) END AS avg_total_amount
FROM per
HAVING count(*) > 0
