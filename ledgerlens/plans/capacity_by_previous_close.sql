-- Per ledger month, the sum of customers' previous month-end balances floored at 0.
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
    WHERE txn_date IS NOT NULL
),
cal AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(txn_date)), date_trunc('month', max(txn_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS ms
    FROM s
),
cm AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS ms, sum(signed) AS flow
    FROM s
    GROUP BY customer_id, date_trunc('month', txn_date)
),
grid AS (
    SELECT c.customer_id, cal.ms FROM (SELECT DISTINCT customer_id FROM s) AS c CROSS JOIN cal
),
prev AS (
    SELECT g.customer_id, g.ms, coalesce(sum(cm.flow), 0) AS close_before
    FROM grid AS g LEFT JOIN cm ON cm.customer_id = g.customer_id AND cm.ms < g.ms
    GROUP BY g.customer_id, g.ms
)
SELECT CAST(last_day(ms) AS DATE) AS month_end, CAST(sum(greatest(close_before, 0)) AS BIGINT) AS capacity
FROM prev
GROUP BY ms
