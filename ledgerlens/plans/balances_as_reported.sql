-- Month-end balances from the versions known at each month's end, and from the final versions.
WITH v AS (
    SELECT DISTINCT txn_id, customer_id, txn_date, txn_type, txn_amount, TIMESTAMP '0001-01-01' AS known_at FROM customer_transactions
    UNION
    SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, CAST(received_at AS TIMESTAMP) FROM txn_feed
),
s AS (
    SELECT *, lead(known_at) OVER (PARTITION BY txn_id ORDER BY known_at) AS replaced_at,
           coalesce(CASE lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
               WHEN 'deposit' THEN txn_amount WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount
           END, 0) AS signed
    FROM v
),
m AS (
    SELECT customer_id, CAST(last_day(CAST(unnest(generate_series(date_trunc('month', min(txn_date)), date_trunc('month', (SELECT max(txn_date) FROM s)), INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
    FROM s WHERE txn_date IS NOT NULL GROUP BY customer_id
)
SELECT m.customer_id, m.month_end,
       CAST(coalesce(sum(signed) FILTER (known_at < month_end + INTERVAL 1 DAY AND (replaced_at IS NULL OR replaced_at >= month_end + INTERVAL 1 DAY)), 0) AS BIGINT) AS reported_balance,
       CAST(coalesce(sum(signed) FILTER (replaced_at IS NULL), 0) AS BIGINT) AS current_balance
FROM m JOIN s ON s.customer_id = m.customer_id AND s.txn_date <= m.month_end
GROUP BY 1, 2
