-- Percent of depositing or withdrawing customers with a positive month that fell by more than 5%.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
m AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           sum(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END) AS cur
    FROM t
    WHERE txn_type IN ('deposit', 'withdrawal')
    GROUP BY customer_id, last_day(txn_date)
),
p AS (
    SELECT *, lag(cur) OVER (PARTITION BY customer_id ORDER BY month_end ASC NULLS FIRST) AS prev
    FROM m
),
q AS (
    SELECT customer_id,
           max(CASE WHEN cur > 0 AND 100 * (prev - cur) / cur > 5 THEN 1 ELSE 0 END) AS ok
    FROM p
    GROUP BY customer_id
)
SELECT CASE WHEN count(*) > 0 THEN CAST(sum(ok) AS DOUBLE) * 100.0 / count(*) END AS pct_customers
FROM q
