-- Floored closing balances of the customers each node holds on every month end.
WITH t AS (
    SELECT customer_id, txn_date,
           coalesce(CASE lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
               WHEN 'deposit' THEN txn_amount WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount
           END, 0) AS signed
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
),
m AS (
    SELECT CAST(last_day(CAST(unnest(generate_series(date_trunc('month', min(txn_date)), date_trunc('month', max(txn_date)), INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
    FROM t
),
b AS (
    SELECT month_end, customer_id, greatest(sum(signed), 0) AS balance
    FROM m JOIN t ON t.txn_date <= m.month_end
    GROUP BY month_end, customer_id
),
h AS (
    SELECT DISTINCT month_end, customer_id, region_id, node_id
    FROM m JOIN customer_nodes AS n ON m.month_end BETWEEN n.start_date AND n.end_date
)
SELECT b.month_end, h.region_id, h.node_id, CAST(sum(b.balance) AS BIGINT) AS capacity
FROM b LEFT JOIN h ON h.month_end = b.month_end AND h.customer_id = b.customer_id
GROUP BY 1, 2, 3
