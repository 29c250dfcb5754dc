-- Mean length of stays on one node, consecutive allocations merged.
WITH d AS (
    SELECT DISTINCT * FROM customer_nodes WHERE start_date IS NOT NULL
), o AS (
    SELECT *,
           lag(region_id) OVER w AS prev_region,
           lag(node_id) OVER w AS prev_node,
           row_number() OVER w AS rn
    FROM d
    WINDOW w AS (PARTITION BY customer_id
                 ORDER BY start_date, end_date ASC NULLS FIRST, region_id ASC NULLS FIRST, node_id ASC NULLS FIRST)
), f AS (
    SELECT *,
           CASE WHEN rn > 1 AND region_id IS NOT NULL AND node_id IS NOT NULL
                     AND region_id = prev_region AND node_id = prev_node THEN 0 ELSE 1 END AS new_stay
    FROM o
), g AS (
    SELECT *,
           sum(new_stay) OVER (PARTITION BY customer_id
                               ORDER BY start_date, end_date ASC NULLS FIRST, region_id ASC NULLS FIRST,
                                        node_id ASC NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay
    FROM f
), st AS (
    SELECT customer_id, stay, min(start_date) AS a, max(end_date) AS b,
           max(CASE WHEN end_date IS NULL OR end_date = DATE '9999-12-31' THEN 1 ELSE 0 END) AS open
    FROM g
    GROUP BY customer_id, stay
)
SELECT CAST(sum(datediff('day', a, b)) AS DOUBLE) / nullif(count(*), 0) AS avg_days
FROM st
WHERE open = 0
