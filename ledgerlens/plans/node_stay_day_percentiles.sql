-- Position-rule percentiles of closed stay lengths per region name, consecutive allocations on
-- one node merged into a stay.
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
    SELECT customer_id, stay, max(region_id) AS region_id, min(start_date) AS a, max(end_date) AS b,
           max(CASE WHEN end_date IS NULL OR end_date = DATE '9999-12-31' THEN 1 ELSE 0 END) AS open
    FROM g
    GROUP BY customer_id, stay
), c AS (
    SELECT r.region_name, datediff('day', st.a, st.b) AS days
    FROM st JOIN regions AS r ON r.region_id = st.region_id
    WHERE st.open = 0
), p AS (
    SELECT region_name, days,
           row_number() OVER (PARTITION BY region_name ORDER BY days ASC NULLS FIRST) AS i,
           count(*) OVER (PARTITION BY region_name) AS n
    FROM c
)
SELECT region_name,
       CAST(min(CASE WHEN days IS NOT NULL AND 100 * (i - 1) >= 50 * n THEN days END) AS INTEGER) AS p50,
       CAST(min(CASE WHEN days IS NOT NULL AND 100 * (i - 1) >= 80 * n THEN days END) AS INTEGER) AS p80,
       CAST(min(CASE WHEN days IS NOT NULL AND 100 * (i - 1) >= 95 * n THEN days END) AS INTEGER) AS p95
FROM p
GROUP BY region_name
