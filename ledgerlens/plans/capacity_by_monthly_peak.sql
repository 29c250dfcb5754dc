-- Sum over customers of their peak month-to-date flow per month number, largest first.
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
r AS (
    SELECT customer_id, month(txn_date) AS month_id,
           sum(signed) OVER (PARTITION BY customer_id, month(txn_date) ORDER BY txn_date ASC NULLS FIRST, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_flow
    FROM s
),
p AS (SELECT customer_id, month_id, max(running_flow) AS peak FROM r GROUP BY customer_id, month_id)
SELECT CAST(month_id AS INTEGER) AS month_id, CAST(sum(peak) AS BIGINT) AS capacity
FROM p
GROUP BY month_id
ORDER BY capacity DESC NULLS LAST
