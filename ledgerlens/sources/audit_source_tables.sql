-- Faulty rows of each source table by fault.
WITH t AS (
    SELECT 'customer_transactions' AS table_name, *, CAST(NULL AS TIMESTAMP) AS received_at FROM customer_transactions
    UNION ALL
    SELECT 'txn_feed', txn_id, customer_id, txn_date, txn_type, txn_amount, received_at FROM txn_feed
),
k AS (
    SELECT *, lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS kind,
           row_number() OVER (PARTITION BY table_name, txn_id, customer_id, txn_date, txn_type, txn_amount, received_at) AS copy
    FROM t
),
n AS (
    SELECT *, row_number() OVER () AS r,
           row_number() OVER (PARTITION BY customer_id, region_id, node_id, start_date, end_date) AS copy
    FROM customer_nodes
),
o AS (
    SELECT DISTINCT a.r
    FROM n AS a JOIN n AS b ON a.customer_id = b.customer_id
        AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
        AND a.start_date <= a.end_date AND b.start_date <= b.end_date
        AND (a.region_id, a.node_id, a.start_date, a.end_date) IS DISTINCT FROM (b.region_id, b.node_id, b.start_date, b.end_date)
),
f AS (
    SELECT table_name, unnest([
        {'fault': 'missing_date', 'n': count(*) FILTER (txn_date IS NULL)},
        {'fault': 'missing_amount', 'n': count(*) FILTER (txn_amount IS NULL)},
        {'fault': 'unknown_type', 'n': count(*) FILTER (kind IS NULL OR kind NOT IN ('deposit', 'purchase', 'withdrawal'))},
        {'fault': 'negative_amount', 'n': count(*) FILTER (txn_amount < 0)},
        {'fault': 'repeated', 'n': count(*) FILTER (copy > 1)}
    ]) AS x
    FROM k GROUP BY table_name
    UNION ALL
    SELECT 'customer_nodes', unnest([
        {'fault': 'missing_value', 'n': count(*) FILTER (customer_id IS NULL OR region_id IS NULL OR node_id IS NULL OR start_date IS NULL OR end_date IS NULL)},
        {'fault': 'unknown_region', 'n': count(*) FILTER (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions))},
        {'fault': 'ends_before_start', 'n': count(*) FILTER (end_date < start_date)},
        {'fault': 'overlap', 'n': count(*) FILTER (r IN (SELECT r FROM o))},
        {'fault': 'repeated', 'n': count(*) FILTER (copy > 1)}
    ])
    FROM n
)
SELECT table_name, x.fault AS fault, CAST(x.n AS BIGINT) AS row_count FROM f
