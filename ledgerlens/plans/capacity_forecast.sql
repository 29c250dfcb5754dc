-- Least-squares line through each node's month-end capacities, three months on.
WITH t AS (
    SELECT customer_id, txn_date,
           coalesce(CASE lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
               WHEN 'deposit' THEN txn_amount WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount
           END, 0) AS signed
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
),
m AS (
    SELECT row_number() OVER (ORDER BY s) AS x, CAST(last_day(CAST(s AS DATE)) AS DATE) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(txn_date)), date_trunc('month', max(txn_date)), INTERVAL 1 MONTH)) AS s FROM t)
),
b AS (
    SELECT month_end, customer_id, greatest(sum(signed), 0) AS balance
    FROM m JOIN t ON t.txn_date <= m.month_end
    GROUP BY month_end, customer_id
),
h AS (
    SELECT DISTINCT month_end, customer_id, region_id, node_id
    FROM m JOIN customer_nodes AS n ON m.month_end BETWEEN n.start_date AND n.end_date
),
c AS (
    SELECT b.month_end, h.region_id, h.node_id, sum(b.balance) AS capacity
    FROM b LEFT JOIN h ON h.month_end = b.month_end AND h.customer_id = b.customer_id
    GROUP BY 1, 2, 3
),
p AS (
    SELECT g.region_id, g.node_id, m.x, coalesce(c.capacity, 0) AS y
    FROM (SELECT DISTINCT region_id, node_id FROM c) AS g CROSS JOIN m
    LEFT JOIN c ON c.month_end = m.month_end AND c.region_id IS NOT DISTINCT FROM g.region_id AND c.node_id IS NOT DISTINCT FROM g.node_id
),
f AS (SELECT region_id, node_id, coalesce(regr_slope(y, x), 0) AS slope, avg(y) AS mean_y, avg(x) AS mean_x, max(x) AS n FROM p GROUP BY 1, 2)
SELECT region_id, node_id,
       CAST(last_day(CAST((SELECT max(month_end) FROM m) - INTERVAL 27 DAY + to_months(CAST(k AS INTEGER)) AS DATE)) AS DATE) AS month_end,
       greatest(mean_y + slope * (n + k - mean_x), 0) AS capacity
FROM f CROSS JOIN (SELECT unnest([1, 2, 3]) AS k)
