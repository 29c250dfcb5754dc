-- Cumulative month-end balance per customer for every month of their calendar.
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
firsts AS (SELECT customer_id, date_trunc('month', min(txn_date)) AS f FROM s GROUP BY customer_id),
lm AS (SELECT date_trunc('month', max(txn_date)) AS l FROM s),
grid AS (
    SELECT customer_id, CAST(unnest(generate_series(f, (SELECT l FROM lm), INTERVAL 1 MONTH)) AS DATE) AS ms
    FROM firsts
),
cm AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS ms,
           CAST(count(*) FILTER (WHERE txn_type = 'deposit') AS BIGINT) AS deposit_count,
       CAST(count(*) FILTER (WHERE txn_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(count(*) FILTER (WHERE txn_type = 'withdrawal') AS BIGINT) AS withdrawal_count,
           coalesce(sum(signed), 0) AS flow
    FROM s
    GROUP BY customer_id, date_trunc('month', txn_date)
),
b AS (
    SELECT g.customer_id, g.ms,
           coalesce(cm.deposit_count, 0) AS deposit_count,
           coalesce(cm.purchase_count, 0) AS purchase_count,
           coalesce(cm.withdrawal_count, 0) AS withdrawal_count,
           coalesce(cm.flow, 0) AS flow,
           sum(coalesce(cm.flow, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM grid AS g LEFT JOIN cm ON cm.customer_id = g.customer_id AND cm.ms = g.ms
)
SELECT customer_id, CAST(last_day(ms) AS DATE) AS month_end, CAST(balance AS BIGINT) AS balance
FROM b
