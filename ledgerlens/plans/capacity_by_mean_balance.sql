-- Capacity per month number from each customer's mean month-number running balance.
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
m AS (
    SELECT customer_id, month(txn_date) AS month_id, year(txn_date) AS year, sum(signed) AS flow
    FROM s
    GROUP BY customer_id, month(txn_date), year(txn_date)
),
r AS (
    SELECT *, sum(flow) OVER (PARTITION BY customer_id ORDER BY month_id ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM m
),
c AS (
    -- mean of running per customer, rounded half away from zero to 4 decimals, in 1e-4 units
    SELECT customer_id,
           CASE WHEN count(running) > 0 THEN
               (CASE WHEN sum(running) < 0 THEN -1 ELSE 1 END)
               * ((abs(sum(running)) * 20000 + count(running)) // (2 * count(running)))
           END AS mean_e4
    FROM r
    GROUP BY customer_id
),
j AS (
    SELECT r.month_id, sum(c.mean_e4) AS total_e4
    FROM r JOIN c ON r.customer_id = c.customer_id
    GROUP BY r.month_id
)
SELECT CAST(month_id AS INTEGER) AS month_id,
       CAST((CASE WHEN total_e4 < 0 THEN -1 ELSE 1 END) * ((abs(total_e4) * 2 + 10000) // 20000) AS BIGINT) AS capacity
FROM j
