-- Allocations with missing dates filled in and overlaps cut off.
WITH n AS (
    SELECT DISTINCT * FROM customer_nodes
),
s AS (
    SELECT customer_id, region_id, node_id, end_date,
           coalesce(start_date, (SELECT max(e.end_date) FROM n AS e WHERE e.customer_id = n.customer_id AND e.end_date < n.end_date) + 1) AS start_date
    FROM n
    WHERE (start_date IS NOT NULL OR end_date IS NOT NULL) AND (start_date IS NULL OR end_date IS NULL OR start_date <= end_date)
),
k AS (
    SELECT *
    FROM s
    WHERE start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY end_date DESC NULLS LAST, region_id DESC NULLS LAST, node_id DESC NULLS LAST
    ) = 1
)
SELECT customer_id, region_id, node_id, start_date,
       coalesce(least(end_date, CAST(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1 AS DATE)), DATE '9999-12-31') AS end_date
FROM k
