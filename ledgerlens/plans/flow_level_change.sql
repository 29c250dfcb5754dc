-- Best split of each customer's monthly net flows into an earlier and a later level.
WITH t AS (
    SELECT customer_id, date_trunc('month', txn_date) AS m,
           coalesce(CASE lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
               WHEN 'deposit' THEN txn_amount WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount
           END, 0) AS signed
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
),
c AS (
    SELECT customer_id, unnest(generate_series(min(m), (SELECT max(m) FROM t), INTERVAL 1 MONTH)) AS m
    FROM t GROUP BY customer_id
),
f AS (SELECT customer_id, m, sum(signed) AS flow FROM t GROUP BY 1, 2),
r AS (
    SELECT c.customer_id, c.m, CAST(coalesce(f.flow, 0) AS HUGEINT) AS flow,
           row_number() OVER (PARTITION BY c.customer_id ORDER BY c.m) AS x, count(*) OVER (PARTITION BY c.customer_id) AS n
    FROM c LEFT JOIN f ON f.customer_id = c.customer_id AND f.m = c.m
),
s AS (
    SELECT a.customer_id, a.m, a.x - 1 AS k, any_value(a.n) AS n, sum(b.flow) AS total, sum(b.flow * b.flow) AS squares,
           sum(b.flow) FILTER (b.x < a.x) AS s1, sum(b.flow) FILTER (b.x >= a.x) AS s2
    FROM r AS a JOIN r AS b ON a.customer_id = b.customer_id
    WHERE a.x > 3 AND a.n - a.x >= 2
    GROUP BY 1, 2, 3
),
g AS (SELECT *, CAST(s1 * s1 * (n - k) + s2 * s2 * k AS HUGEINT) AS top, k * (n - k) AS below FROM s),
b AS (
    SELECT * FROM g
    WHERE NOT EXISTS (
        SELECT 1 FROM g AS o
        WHERE o.customer_id = g.customer_id AND (o.top * g.below > g.top * o.below OR (o.top * g.below = g.top * o.below AND o.k < g.k))
    )
)
SELECT customer_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS change_month_end, s1 / k AS flow_before, s2 / (n - k) AS flow_after
FROM b
WHERE n * squares > total * total AND (n * squares + total * total) * below <= 2 * n * top
